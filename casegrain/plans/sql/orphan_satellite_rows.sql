-- Satellite rows and cases missing from the case base.
SELECT 'static_0' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM static_0
UNION ALL
SELECT 'static_cb_0' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM static_cb_0
UNION ALL
SELECT 'person_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM person_1
UNION ALL
SELECT 'applprev_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM applprev_1
UNION ALL
SELECT 'other_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM other_1
UNION ALL
SELECT 'deposit_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM deposit_1
UNION ALL
SELECT 'debitcard_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM debitcard_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM credit_bureau_b_1
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM credit_bureau_b_2
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_rows,
       count(DISTINCT case_id) FILTER (WHERE case_id NOT IN (SELECT case_id FROM case_base)) AS orphan_cases
FROM tax_registry_a_1
