-- Deposit totals joined back to the primary deposit records.
WITH r AS (SELECT DISTINCT * FROM deposit_1),
t AS (SELECT case_id, sum(coalesce(nullif(amount_416A, 'NaN'::DOUBLE), 0)) AS deposit FROM r GROUP BY case_id)
SELECT t.case_id, t.deposit FROM t WHERE t.case_id IN (SELECT case_id FROM r WHERE num_group1 = 0)
