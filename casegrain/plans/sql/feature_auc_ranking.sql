-- Exact ROC AUC of every model-table feature against the label, ranked.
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
l AS (SELECT feature, value, target FROM (UNPIVOT (SELECT target, WEEK_NUM::DOUBLE AS WEEK_NUM, price_1097A::DOUBLE AS price_1097A, numrejects9m_859L::DOUBLE AS numrejects9m_859L, pctinstlsallpaidlate1d_3546856L::DOUBLE AS pctinstlsallpaidlate1d_3546856L, totalsettled_863A::DOUBLE AS totalsettled_863A, maxannuity_159A::DOUBLE AS maxannuity_159A, disbursedcredamount_1113A::DOUBLE AS disbursedcredamount_1113A, maxdpdlast24m_143P::DOUBLE AS maxdpdlast24m_143P, maxdpdlast12m_727P::DOUBLE AS maxdpdlast12m_727P, avgdpdtolclosure24_3658938P::DOUBLE AS avgdpdtolclosure24_3658938P, numinstlswithdpd10_728L::DOUBLE AS numinstlswithdpd10_728L, annuity_780A::DOUBLE AS annuity_780A, maxdpdtolerance_374P::DOUBLE AS maxdpdtolerance_374P, credamount_770A::DOUBLE AS credamount_770A, maxdebt4_972A::DOUBLE AS maxdebt4_972A, mainoccupationinc_384A::DOUBLE AS mainoccupationinc_384A, amtdepositbalance_4809441A::DOUBLE AS amtdepositbalance_4809441A, amtdebitincoming_4809443A::DOUBLE AS amtdebitincoming_4809443A, amtdebitoutgoing_4809440A::DOUBLE AS amtdebitoutgoing_4809440A, deposit::DOUBLE AS deposit, debtoutstand_525A::DOUBLE AS debtoutstand_525A, totaloutstanddebtvalue_39A::DOUBLE AS totaloutstanddebtvalue_39A, overdueamountmax2_14A::DOUBLE AS overdueamountmax2_14A, overdueamountmax_155A::DOUBLE AS overdueamountmax_155A, monthlyinstlamount_332A::DOUBLE AS monthlyinstlamount_332A, dpdmax_139P::DOUBLE AS dpdmax_139P, numberofoverdueinstlmax_1039L::DOUBLE AS numberofoverdueinstlmax_1039L, totalamount_881A::DOUBLE AS totalamount_881A, dpdmax_851P::DOUBLE AS dpdmax_851P, all_pmts_dpdvalue_108P::DOUBLE AS all_pmts_dpdvalue_108P, all_pmts_pmtsoverdue_635A::DOUBLE AS all_pmts_pmtsoverdue_635A, amount_4527230A::DOUBLE AS amount_4527230A, all_last180dayaveragebalance_704A::DOUBLE AS all_last180dayaveragebalance_704A, all_last180dayturnover_1134A::DOUBLE AS all_last180dayturnover_1134A, annuity_853A::DOUBLE AS annuity_853A, mainoccupationinc_437A::DOUBLE AS mainoccupationinc_437A FROM mt) ON WEEK_NUM, price_1097A, numrejects9m_859L, pctinstlsallpaidlate1d_3546856L, totalsettled_863A, maxannuity_159A, disbursedcredamount_1113A, maxdpdlast24m_143P, maxdpdlast12m_727P, avgdpdtolclosure24_3658938P, numinstlswithdpd10_728L, annuity_780A, maxdpdtolerance_374P, credamount_770A, maxdebt4_972A, mainoccupationinc_384A, amtdepositbalance_4809441A, amtdebitincoming_4809443A, amtdebitoutgoing_4809440A, deposit, debtoutstand_525A, totaloutstanddebtvalue_39A, overdueamountmax2_14A, overdueamountmax_155A, monthlyinstlamount_332A, dpdmax_139P, numberofoverdueinstlmax_1039L, totalamount_881A, dpdmax_851P, all_pmts_dpdvalue_108P, all_pmts_pmtsoverdue_635A, amount_4527230A, all_last180dayaveragebalance_704A, all_last180dayturnover_1134A, annuity_853A, mainoccupationinc_437A INTO NAME feature VALUE value)),
c AS (SELECT feature, value, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg FROM l GROUP BY feature, value),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (
  SELECT feature, sum(pos + neg)::BIGINT AS rows, sum(pos)::BIGINT AS positives,
         CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM r GROUP BY feature
),
f AS (SELECT * FROM (VALUES ('WEEK_NUM', 1), ('price_1097A', 2), ('numrejects9m_859L', 3), ('pctinstlsallpaidlate1d_3546856L', 4), ('totalsettled_863A', 5), ('maxannuity_159A', 6), ('disbursedcredamount_1113A', 7), ('maxdpdlast24m_143P', 8), ('maxdpdlast12m_727P', 9), ('avgdpdtolclosure24_3658938P', 10), ('numinstlswithdpd10_728L', 11), ('annuity_780A', 12), ('maxdpdtolerance_374P', 13), ('credamount_770A', 14), ('maxdebt4_972A', 15), ('mainoccupationinc_384A', 16), ('amtdepositbalance_4809441A', 17), ('amtdebitincoming_4809443A', 18), ('amtdebitoutgoing_4809440A', 19), ('deposit', 20), ('debtoutstand_525A', 21), ('totaloutstanddebtvalue_39A', 22), ('overdueamountmax2_14A', 23), ('overdueamountmax_155A', 24), ('monthlyinstlamount_332A', 25), ('dpdmax_139P', 26), ('numberofoverdueinstlmax_1039L', 27), ('totalamount_881A', 28), ('dpdmax_851P', 29), ('all_pmts_dpdvalue_108P', 30), ('all_pmts_pmtsoverdue_635A', 31), ('amount_4527230A', 32), ('all_last180dayaveragebalance_704A', 33), ('all_last180dayturnover_1134A', 34), ('annuity_853A', 35), ('mainoccupationinc_437A', 36)) t(feature, position))
SELECT f.feature, coalesce(a.rows, 0)::BIGINT AS rows, coalesce(a.positives, 0)::BIGINT AS positives, a.auc,
       (row_number() OVER (ORDER BY a.auc DESC NULLS LAST, f.position))::INTEGER AS rank
FROM f LEFT JOIN a USING (feature)
