-- Debit-card totals joined back to the primary card records.
WITH r AS (SELECT DISTINCT * FROM debitcard_1),
t AS (
  SELECT case_id,
         sum(coalesce(CAST(last180dayaveragebalance_704A AS DOUBLE), 0)) AS all_last180dayaveragebalance_704A,
         sum(coalesce(CAST(last180dayturnover_1134A AS DOUBLE), 0)) AS all_last180dayturnover_1134A,
         sum(coalesce(nullif(last30dayturnover_651A, 'NaN'::DOUBLE), 0)) AS all_last30dayturnover_651A
  FROM r GROUP BY case_id
)
SELECT * FROM t WHERE case_id IN (SELECT case_id FROM r WHERE num_group1 = 0)
