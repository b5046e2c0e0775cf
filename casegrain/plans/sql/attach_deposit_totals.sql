-- Every deposit record with its case total, joined back from a grouped total.
WITH r AS (SELECT DISTINCT * FROM deposit_1),
t AS (SELECT case_id, sum(coalesce(nullif(amount_416A, 'NaN'::DOUBLE), 0)) AS case_total FROM r GROUP BY case_id)
SELECT r.case_id, r.num_group1, nullif(r.amount_416A, 'NaN'::DOUBLE) AS amount_416A, t.case_total
FROM r JOIN t USING (case_id)
