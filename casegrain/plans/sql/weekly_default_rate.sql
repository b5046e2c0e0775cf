-- Default rate per raw decision week over training cases.
SELECT WEEK_NUM, count(*) AS cases, count(*) FILTER (WHERE target = 1) AS positives,
       (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS default_rate
FROM case_base WHERE target IS NOT NULL GROUP BY WEEK_NUM
