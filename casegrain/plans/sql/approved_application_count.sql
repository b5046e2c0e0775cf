-- Primary application income and the approved count, joined back per case.
WITH a AS (SELECT DISTINCT * FROM applprev_1),
p AS (SELECT case_id, nullif(mainoccupationinc_437A, 'NaN'::DOUBLE) AS mainoccupationinc_437A FROM a WHERE num_group1 = 0),
n AS (SELECT case_id, count(*) FILTER (WHERE status_219L = 'A') AS approved_applications FROM a GROUP BY case_id)
SELECT p.case_id, p.mainoccupationinc_437A, CAST(n.approved_applications AS BIGINT) AS approved_applications
FROM p JOIN n USING (case_id)
