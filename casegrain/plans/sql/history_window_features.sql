WITH decisions AS (
    SELECT case_id, TRY_CAST(date_decision AS DATE) AS decision FROM case_base),
apps AS (
    SELECT case_id, count(*) AS applications, count(*) FILTER (WHERE status_219L = 'A') AS approved,
           coalesce(sum(credamount_590A) FILTER (WHERE NOT isnan(credamount_590A)), 0) AS applied_amount,
           min(date_diff('day', day, decision)) AS days_since_application
    FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(creationdate_885D, '\d{4}-\d{2}-\d{2}')
                                  THEN TRY_CAST(creationdate_885D AS DATE) END AS day FROM applprev_1)
    JOIN decisions USING (case_id)
    WHERE date_diff('day', day, decision) BETWEEN 1 AND 365 GROUP BY case_id),
bureau AS (
    SELECT case_id, count(*) AS contracts,
           coalesce(sum(debtoutstand_525A) FILTER (WHERE NOT isnan(debtoutstand_525A)), 0) AS contract_debt,
           max(dpdmax_139P) FILTER (WHERE NOT isnan(dpdmax_139P)) AS max_dpd
    FROM (SELECT DISTINCT *, CASE WHEN regexp_full_match(dateofcredstart_739D, '\d{4}-\d{2}-\d{2}')
                                  THEN TRY_CAST(dateofcredstart_739D AS DATE) END AS day FROM credit_bureau_a_1)
    JOIN decisions USING (case_id)
    WHERE date_diff('day', day, decision) BETWEEN 1 AND 365 GROUP BY case_id)
SELECT case_id, coalesce(applications, 0) AS applications, coalesce(approved, 0) AS approved,
       coalesce(applied_amount, 0) AS applied_amount, days_since_application,
       coalesce(contracts, 0) AS contracts, coalesce(contract_debt, 0) AS contract_debt, max_dpd
FROM case_base LEFT JOIN apps USING (case_id) LEFT JOIN bureau USING (case_id)
