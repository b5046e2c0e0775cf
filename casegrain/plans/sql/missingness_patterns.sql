-- Missingness patterns of the training model table with row and class counts.
WITH mt AS (
WITH base AS (
  SELECT case_id, CASE WHEN WEEK_NUM >= 52 THEN WEEK_NUM % 52 ELSE WEEK_NUM END AS WEEK_NUM, target
  FROM case_base WHERE target IS NOT NULL
),
s0 AS (
  SELECT DISTINCT case_id, nullif(price_1097A, 'NaN'::DOUBLE) AS price_1097A, nullif(numrejects9m_859L, 'NaN'::DOUBLE) AS numrejects9m_859L, nullif(pctinstlsallpaidlate1d_3546856L, 'NaN'::DOUBLE) AS pctinstlsallpaidlate1d_3546856L, nullif(totalsettled_863A, 'NaN'::DOUBLE) AS totalsettled_863A, nullif(maxannuity_159A, 'NaN'::DOUBLE) AS maxannuity_159A, nullif(disbursedcredamount_1113A, 'NaN'::DOUBLE) AS disbursedcredamount_1113A, nullif(maxdpdlast24m_143P, 'NaN'::DOUBLE) AS maxdpdlast24m_143P, nullif(maxdpdlast12m_727P, 'NaN'::DOUBLE) AS maxdpdlast12m_727P, nullif(avgdpdtolclosure24_3658938P, 'NaN'::DOUBLE) AS avgdpdtolclosure24_3658938P, nullif(numinstlswithdpd10_728L, 'NaN'::DOUBLE) AS numinstlswithdpd10_728L, nullif(annuity_780A, 'NaN'::DOUBLE) AS annuity_780A, nullif(maxdpdtolerance_374P, 'NaN'::DOUBLE) AS maxdpdtolerance_374P, nullif(credamount_770A, 'NaN'::DOUBLE) AS credamount_770A, nullif(maxdebt4_972A, 'NaN'::DOUBLE) AS maxdebt4_972A
  FROM static_0
),
person_1_p AS (
  SELECT DISTINCT case_id, nullif(mainoccupationinc_384A, 'NaN'::DOUBLE) AS mainoccupationinc_384A
  FROM person_1 WHERE num_group1 = 0
),
other_1_p AS (
  SELECT DISTINCT case_id, nullif(amtdepositbalance_4809441A, 'NaN'::DOUBLE) AS amtdepositbalance_4809441A, nullif(amtdebitincoming_4809443A, 'NaN'::DOUBLE) AS amtdebitincoming_4809443A, nullif(amtdebitoutgoing_4809440A, 'NaN'::DOUBLE) AS amtdebitoutgoing_4809440A
  FROM other_1 WHERE num_group1 = 0
),
credit_bureau_a_1_p AS (
  SELECT DISTINCT case_id, nullif(debtoutstand_525A, 'NaN'::DOUBLE) AS debtoutstand_525A, nullif(totaloutstanddebtvalue_39A, 'NaN'::DOUBLE) AS totaloutstanddebtvalue_39A, nullif(overdueamountmax2_14A, 'NaN'::DOUBLE) AS overdueamountmax2_14A, nullif(overdueamountmax_155A, 'NaN'::DOUBLE) AS overdueamountmax_155A, nullif(monthlyinstlamount_332A, 'NaN'::DOUBLE) AS monthlyinstlamount_332A, nullif(dpdmax_139P, 'NaN'::DOUBLE) AS dpdmax_139P, nullif(numberofoverdueinstlmax_1039L, 'NaN'::DOUBLE) AS numberofoverdueinstlmax_1039L
  FROM credit_bureau_a_1 WHERE num_group1 = 0
),
credit_bureau_b_1_p AS (
  SELECT DISTINCT case_id, nullif(totalamount_881A, 'NaN'::DOUBLE) AS totalamount_881A, nullif(dpdmax_851P, 'NaN'::DOUBLE) AS dpdmax_851P
  FROM credit_bureau_b_1 WHERE num_group1 = 0
),
tax_registry_a_1_p AS (
  SELECT DISTINCT case_id, nullif(amount_4527230A, 'NaN'::DOUBLE) AS amount_4527230A
  FROM tax_registry_a_1 WHERE num_group1 = 0
),
applprev_1_p AS (
  SELECT DISTINCT case_id, nullif(annuity_853A, 'NaN'::DOUBLE) AS annuity_853A, nullif(mainoccupationinc_437A, 'NaN'::DOUBLE) AS mainoccupationinc_437A
  FROM applprev_1 WHERE num_group1 = 0
),
deposit_rows AS (SELECT DISTINCT * FROM deposit_1),
deposit_t AS (
  SELECT p.case_id, t.deposit FROM (SELECT DISTINCT case_id FROM deposit_rows WHERE num_group1 = 0) p
  JOIN (SELECT case_id, sum(coalesce(nullif(amount_416A, 'NaN'::DOUBLE), 0)) AS deposit FROM deposit_rows GROUP BY case_id) t USING (case_id)
),
debit_rows AS (SELECT DISTINCT * FROM debitcard_1),
debit_t AS (
  SELECT p.case_id, t.all_last180dayaveragebalance_704A, t.all_last180dayturnover_1134A
  FROM (SELECT DISTINCT case_id FROM debit_rows WHERE num_group1 = 0) p
  JOIN (SELECT case_id, sum(coalesce(CAST(last180dayaveragebalance_704A AS DOUBLE), 0)) AS all_last180dayaveragebalance_704A,
               sum(coalesce(CAST(last180dayturnover_1134A AS DOUBLE), 0)) AS all_last180dayturnover_1134A
        FROM debit_rows GROUP BY case_id) t USING (case_id)
),
b2 AS (
  SELECT case_id, sum(coalesce(nullif(pmts_dpdvalue_108P, 'NaN'::DOUBLE), 0)) AS all_pmts_dpdvalue_108P,
         sum(coalesce(nullif(pmts_pmtsoverdue_635A, 'NaN'::DOUBLE), 0)) AS all_pmts_pmtsoverdue_635A
  FROM (SELECT DISTINCT * FROM credit_bureau_b_2) GROUP BY case_id
)
SELECT b.case_id, b.WEEK_NUM, b.target,
       s0.price_1097A,
       s0.numrejects9m_859L,
       s0.pctinstlsallpaidlate1d_3546856L,
       s0.totalsettled_863A,
       s0.maxannuity_159A,
       s0.disbursedcredamount_1113A,
       s0.maxdpdlast24m_143P,
       s0.maxdpdlast12m_727P,
       s0.avgdpdtolclosure24_3658938P,
       s0.numinstlswithdpd10_728L,
       s0.annuity_780A,
       s0.maxdpdtolerance_374P,
       s0.credamount_770A,
       s0.maxdebt4_972A,
       person_1_p.mainoccupationinc_384A,
       other_1_p.amtdepositbalance_4809441A,
       other_1_p.amtdebitincoming_4809443A,
       other_1_p.amtdebitoutgoing_4809440A,
       deposit_t.deposit,
       credit_bureau_a_1_p.debtoutstand_525A,
       credit_bureau_a_1_p.totaloutstanddebtvalue_39A,
       credit_bureau_a_1_p.overdueamountmax2_14A,
       credit_bureau_a_1_p.overdueamountmax_155A,
       credit_bureau_a_1_p.monthlyinstlamount_332A,
       credit_bureau_a_1_p.dpdmax_139P,
       credit_bureau_a_1_p.numberofoverdueinstlmax_1039L,
       credit_bureau_b_1_p.totalamount_881A,
       credit_bureau_b_1_p.dpdmax_851P,
       b2.all_pmts_dpdvalue_108P,
       b2.all_pmts_pmtsoverdue_635A,
       tax_registry_a_1_p.amount_4527230A,
       debit_t.all_last180dayaveragebalance_704A,
       debit_t.all_last180dayturnover_1134A,
       applprev_1_p.annuity_853A,
       applprev_1_p.mainoccupationinc_437A
FROM base b
LEFT JOIN s0 ON s0.case_id = b.case_id
LEFT JOIN person_1_p ON person_1_p.case_id = b.case_id
LEFT JOIN other_1_p ON other_1_p.case_id = b.case_id
LEFT JOIN deposit_t ON deposit_t.case_id = b.case_id
LEFT JOIN credit_bureau_a_1_p ON credit_bureau_a_1_p.case_id = b.case_id
LEFT JOIN credit_bureau_b_1_p ON credit_bureau_b_1_p.case_id = b.case_id
LEFT JOIN b2 ON b2.case_id = b.case_id
LEFT JOIN tax_registry_a_1_p ON tax_registry_a_1_p.case_id = b.case_id
LEFT JOIN debit_t ON debit_t.case_id = b.case_id
LEFT JOIN applprev_1_p ON applprev_1_p.case_id = b.case_id
),
m AS (SELECT (CASE WHEN WEEK_NUM IS NOT NULL THEN 1 ELSE 0 END)::BIGINT | (CASE WHEN price_1097A IS NOT NULL THEN 2 ELSE 0 END)::BIGINT | (CASE WHEN numrejects9m_859L IS NOT NULL THEN 4 ELSE 0 END)::BIGINT | (CASE WHEN pctinstlsallpaidlate1d_3546856L IS NOT NULL THEN 8 ELSE 0 END)::BIGINT | (CASE WHEN totalsettled_863A IS NOT NULL THEN 16 ELSE 0 END)::BIGINT | (CASE WHEN maxannuity_159A IS NOT NULL THEN 32 ELSE 0 END)::BIGINT | (CASE WHEN disbursedcredamount_1113A IS NOT NULL THEN 64 ELSE 0 END)::BIGINT | (CASE WHEN maxdpdlast24m_143P IS NOT NULL THEN 128 ELSE 0 END)::BIGINT | (CASE WHEN maxdpdlast12m_727P IS NOT NULL THEN 256 ELSE 0 END)::BIGINT | (CASE WHEN avgdpdtolclosure24_3658938P IS NOT NULL THEN 512 ELSE 0 END)::BIGINT | (CASE WHEN numinstlswithdpd10_728L IS NOT NULL THEN 1024 ELSE 0 END)::BIGINT | (CASE WHEN annuity_780A IS NOT NULL THEN 2048 ELSE 0 END)::BIGINT | (CASE WHEN maxdpdtolerance_374P IS NOT NULL THEN 4096 ELSE 0 END)::BIGINT | (CASE WHEN credamount_770A IS NOT NULL THEN 8192 ELSE 0 END)::BIGINT | (CASE WHEN maxdebt4_972A IS NOT NULL THEN 16384 ELSE 0 END)::BIGINT | (CASE WHEN mainoccupationinc_384A IS NOT NULL THEN 32768 ELSE 0 END)::BIGINT | (CASE WHEN amtdepositbalance_4809441A IS NOT NULL THEN 65536 ELSE 0 END)::BIGINT | (CASE WHEN amtdebitincoming_4809443A IS NOT NULL THEN 131072 ELSE 0 END)::BIGINT | (CASE WHEN amtdebitoutgoing_4809440A IS NOT NULL THEN 262144 ELSE 0 END)::BIGINT | (CASE WHEN deposit IS NOT NULL THEN 524288 ELSE 0 END)::BIGINT | (CASE WHEN debtoutstand_525A IS NOT NULL THEN 1048576 ELSE 0 END)::BIGINT | (CASE WHEN totaloutstanddebtvalue_39A IS NOT NULL THEN 2097152 ELSE 0 END)::BIGINT | (CASE WHEN overdueamountmax2_14A IS NOT NULL THEN 4194304 ELSE 0 END)::BIGINT | (CASE WHEN overdueamountmax_155A IS NOT NULL THEN 8388608 ELSE 0 END)::BIGINT | (CASE WHEN monthlyinstlamount_332A IS NOT NULL THEN 16777216 ELSE 0 END)::BIGINT | (CASE WHEN dpdmax_139P IS NOT NULL THEN 33554432 ELSE 0 END)::BIGINT | (CASE WHEN numberofoverdueinstlmax_1039L IS NOT NULL THEN 67108864 ELSE 0 END)::BIGINT | (CASE WHEN totalamount_881A IS NOT NULL THEN 134217728 ELSE 0 END)::BIGINT | (CASE WHEN dpdmax_851P IS NOT NULL THEN 268435456 ELSE 0 END)::BIGINT | (CASE WHEN all_pmts_dpdvalue_108P IS NOT NULL THEN 536870912 ELSE 0 END)::BIGINT | (CASE WHEN all_pmts_pmtsoverdue_635A IS NOT NULL THEN 1073741824 ELSE 0 END)::BIGINT | (CASE WHEN amount_4527230A IS NOT NULL THEN 2147483648 ELSE 0 END)::BIGINT | (CASE WHEN all_last180dayaveragebalance_704A IS NOT NULL THEN 4294967296 ELSE 0 END)::BIGINT | (CASE WHEN all_last180dayturnover_1134A IS NOT NULL THEN 8589934592 ELSE 0 END)::BIGINT | (CASE WHEN annuity_853A IS NOT NULL THEN 17179869184 ELSE 0 END)::BIGINT | (CASE WHEN mainoccupationinc_437A IS NOT NULL THEN 34359738368 ELSE 0 END)::BIGINT AS mask, target FROM mt)
SELECT list_filter([CASE WHEN (mask & 1) <> 0 THEN 'WEEK_NUM' END, CASE WHEN (mask & 2) <> 0 THEN 'price_1097A' END, CASE WHEN (mask & 4) <> 0 THEN 'numrejects9m_859L' END, CASE WHEN (mask & 8) <> 0 THEN 'pctinstlsallpaidlate1d_3546856L' END, CASE WHEN (mask & 16) <> 0 THEN 'totalsettled_863A' END, CASE WHEN (mask & 32) <> 0 THEN 'maxannuity_159A' END, CASE WHEN (mask & 64) <> 0 THEN 'disbursedcredamount_1113A' END, CASE WHEN (mask & 128) <> 0 THEN 'maxdpdlast24m_143P' END, CASE WHEN (mask & 256) <> 0 THEN 'maxdpdlast12m_727P' END, CASE WHEN (mask & 512) <> 0 THEN 'avgdpdtolclosure24_3658938P' END, CASE WHEN (mask & 1024) <> 0 THEN 'numinstlswithdpd10_728L' END, CASE WHEN (mask & 2048) <> 0 THEN 'annuity_780A' END, CASE WHEN (mask & 4096) <> 0 THEN 'maxdpdtolerance_374P' END, CASE WHEN (mask & 8192) <> 0 THEN 'credamount_770A' END, CASE WHEN (mask & 16384) <> 0 THEN 'maxdebt4_972A' END, CASE WHEN (mask & 32768) <> 0 THEN 'mainoccupationinc_384A' END, CASE WHEN (mask & 65536) <> 0 THEN 'amtdepositbalance_4809441A' END, CASE WHEN (mask & 131072) <> 0 THEN 'amtdebitincoming_4809443A' END, CASE WHEN (mask & 262144) <> 0 THEN 'amtdebitoutgoing_4809440A' END, CASE WHEN (mask & 524288) <> 0 THEN 'deposit' END, CASE WHEN (mask & 1048576) <> 0 THEN 'debtoutstand_525A' END, CASE WHEN (mask & 2097152) <> 0 THEN 'totaloutstanddebtvalue_39A' END, CASE WHEN (mask & 4194304) <> 0 THEN 'overdueamountmax2_14A' END, CASE WHEN (mask & 8388608) <> 0 THEN 'overdueamountmax_155A' END, CASE WHEN (mask & 16777216) <> 0 THEN 'monthlyinstlamount_332A' END, CASE WHEN (mask & 33554432) <> 0 THEN 'dpdmax_139P' END, CASE WHEN (mask & 67108864) <> 0 THEN 'numberofoverdueinstlmax_1039L' END, CASE WHEN (mask & 134217728) <> 0 THEN 'totalamount_881A' END, CASE WHEN (mask & 268435456) <> 0 THEN 'dpdmax_851P' END, CASE WHEN (mask & 536870912) <> 0 THEN 'all_pmts_dpdvalue_108P' END, CASE WHEN (mask & 1073741824) <> 0 THEN 'all_pmts_pmtsoverdue_635A' END, CASE WHEN (mask & 2147483648) <> 0 THEN 'amount_4527230A' END, CASE WHEN (mask & 4294967296) <> 0 THEN 'all_last180dayaveragebalance_704A' END, CASE WHEN (mask & 8589934592) <> 0 THEN 'all_last180dayturnover_1134A' END, CASE WHEN (mask & 17179869184) <> 0 THEN 'annuity_853A' END, CASE WHEN (mask & 34359738368) <> 0 THEN 'mainoccupationinc_437A' END], lambda x: x IS NOT NULL) AS pattern, bit_count(mask)::INTEGER AS feature_count,
       count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       count(*) FILTER (WHERE target = 0) AS negatives
FROM m GROUP BY mask
