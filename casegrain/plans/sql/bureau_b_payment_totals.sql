-- Second-bureau payment totals over both ordinals.
SELECT case_id,
       sum(coalesce(nullif(pmts_dpdvalue_108P, 'NaN'::DOUBLE), 0)) AS all_pmts_dpdvalue_108P,
       sum(coalesce(nullif(pmts_pmtsoverdue_635A, 'NaN'::DOUBLE), 0)) AS all_pmts_pmtsoverdue_635A
FROM (SELECT DISTINCT * FROM credit_bureau_b_2)
GROUP BY case_id
