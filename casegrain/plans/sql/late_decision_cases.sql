-- Cases whose week lies below the latest week of all smaller case ids.
WITH w AS (
  SELECT case_id, WEEK_NUM,
         max(WEEK_NUM) OVER (ORDER BY case_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM case_base
)
SELECT case_id, WEEK_NUM, prior - WEEK_NUM AS lag_weeks FROM w WHERE WEEK_NUM < prior
