-- Current debt written as the full six-branch case over the two debt columns.
WITH s AS (
  SELECT DISTINCT case_id, nullif(currdebt_22A, 'NaN'::DOUBLE) AS a, nullif(currdebtcredtyperange_828A, 'NaN'::DOUBLE) AS b
  FROM static_0
)
SELECT case_id, a AS currdebt_22A, b AS currdebtcredtyperange_828A,
       CASE WHEN a IS NULL THEN b
            WHEN a = 0 AND b <> 0 THEN a
            WHEN a <> 0 AND b = 0 THEN a
            WHEN a <> 0 AND b <> 0 THEN a
            WHEN a = 0 AND b = 0 THEN a
            ELSE a END AS current_debt
FROM s
