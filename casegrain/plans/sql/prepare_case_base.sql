-- Every case with its week wrapped into a 52-week cycle.
SELECT case_id, CASE WHEN WEEK_NUM >= 52 THEN WEEK_NUM % 52 ELSE WEEK_NUM END AS WEEK_NUM, target
FROM case_base
