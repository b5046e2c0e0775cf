-- Null count and share of every column of every table; NaN counts as null.
SELECT 'case_base' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM case_base
UNION ALL
SELECT 'case_base' AS table_name, 'date_decision' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE date_decision IS NULL) AS null_count, (count(*) FILTER (WHERE date_decision IS NULL))::DOUBLE / count(*) AS null_share FROM case_base
UNION ALL
SELECT 'case_base' AS table_name, 'MONTH' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE MONTH IS NULL) AS null_count, (count(*) FILTER (WHERE MONTH IS NULL))::DOUBLE / count(*) AS null_share FROM case_base
UNION ALL
SELECT 'case_base' AS table_name, 'WEEK_NUM' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE WEEK_NUM IS NULL) AS null_count, (count(*) FILTER (WHERE WEEK_NUM IS NULL))::DOUBLE / count(*) AS null_share FROM case_base
UNION ALL
SELECT 'case_base' AS table_name, 'target' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE target IS NULL) AS null_count, (count(*) FILTER (WHERE target IS NULL))::DOUBLE / count(*) AS null_share FROM case_base
UNION ALL
SELECT 'static_0' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'actualdpdtolerance_344P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (actualdpdtolerance_344P IS NULL OR isnan(actualdpdtolerance_344P))) AS null_count, (count(*) FILTER (WHERE (actualdpdtolerance_344P IS NULL OR isnan(actualdpdtolerance_344P))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'amtinstpaidbefduel24m_4187115A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amtinstpaidbefduel24m_4187115A IS NULL OR isnan(amtinstpaidbefduel24m_4187115A))) AS null_count, (count(*) FILTER (WHERE (amtinstpaidbefduel24m_4187115A IS NULL OR isnan(amtinstpaidbefduel24m_4187115A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'annuity_780A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (annuity_780A IS NULL OR isnan(annuity_780A))) AS null_count, (count(*) FILTER (WHERE (annuity_780A IS NULL OR isnan(annuity_780A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'avgdpdtolclosure24_3658938P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (avgdpdtolclosure24_3658938P IS NULL OR isnan(avgdpdtolclosure24_3658938P))) AS null_count, (count(*) FILTER (WHERE (avgdpdtolclosure24_3658938P IS NULL OR isnan(avgdpdtolclosure24_3658938P))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'credamount_770A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (credamount_770A IS NULL OR isnan(credamount_770A))) AS null_count, (count(*) FILTER (WHERE (credamount_770A IS NULL OR isnan(credamount_770A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'currdebt_22A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (currdebt_22A IS NULL OR isnan(currdebt_22A))) AS null_count, (count(*) FILTER (WHERE (currdebt_22A IS NULL OR isnan(currdebt_22A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'currdebtcredtyperange_828A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (currdebtcredtyperange_828A IS NULL OR isnan(currdebtcredtyperange_828A))) AS null_count, (count(*) FILTER (WHERE (currdebtcredtyperange_828A IS NULL OR isnan(currdebtcredtyperange_828A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'disbursedcredamount_1113A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (disbursedcredamount_1113A IS NULL OR isnan(disbursedcredamount_1113A))) AS null_count, (count(*) FILTER (WHERE (disbursedcredamount_1113A IS NULL OR isnan(disbursedcredamount_1113A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'eir_270L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (eir_270L IS NULL OR isnan(eir_270L))) AS null_count, (count(*) FILTER (WHERE (eir_270L IS NULL OR isnan(eir_270L))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'lastapprdate_640D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE lastapprdate_640D IS NULL) AS null_count, (count(*) FILTER (WHERE lastapprdate_640D IS NULL))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'lastst_736L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE lastst_736L IS NULL) AS null_count, (count(*) FILTER (WHERE lastst_736L IS NULL))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'maxannuity_159A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (maxannuity_159A IS NULL OR isnan(maxannuity_159A))) AS null_count, (count(*) FILTER (WHERE (maxannuity_159A IS NULL OR isnan(maxannuity_159A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'maxdebt4_972A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (maxdebt4_972A IS NULL OR isnan(maxdebt4_972A))) AS null_count, (count(*) FILTER (WHERE (maxdebt4_972A IS NULL OR isnan(maxdebt4_972A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'maxdpdlast12m_727P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (maxdpdlast12m_727P IS NULL OR isnan(maxdpdlast12m_727P))) AS null_count, (count(*) FILTER (WHERE (maxdpdlast12m_727P IS NULL OR isnan(maxdpdlast12m_727P))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'maxdpdlast24m_143P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (maxdpdlast24m_143P IS NULL OR isnan(maxdpdlast24m_143P))) AS null_count, (count(*) FILTER (WHERE (maxdpdlast24m_143P IS NULL OR isnan(maxdpdlast24m_143P))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'maxdpdtolerance_374P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (maxdpdtolerance_374P IS NULL OR isnan(maxdpdtolerance_374P))) AS null_count, (count(*) FILTER (WHERE (maxdpdtolerance_374P IS NULL OR isnan(maxdpdtolerance_374P))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'numinstlswithdpd10_728L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (numinstlswithdpd10_728L IS NULL OR isnan(numinstlswithdpd10_728L))) AS null_count, (count(*) FILTER (WHERE (numinstlswithdpd10_728L IS NULL OR isnan(numinstlswithdpd10_728L))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'numrejects9m_859L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (numrejects9m_859L IS NULL OR isnan(numrejects9m_859L))) AS null_count, (count(*) FILTER (WHERE (numrejects9m_859L IS NULL OR isnan(numrejects9m_859L))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'pctinstlsallpaidlate1d_3546856L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (pctinstlsallpaidlate1d_3546856L IS NULL OR isnan(pctinstlsallpaidlate1d_3546856L))) AS null_count, (count(*) FILTER (WHERE (pctinstlsallpaidlate1d_3546856L IS NULL OR isnan(pctinstlsallpaidlate1d_3546856L))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'pmtnum_254L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (pmtnum_254L IS NULL OR isnan(pmtnum_254L))) AS null_count, (count(*) FILTER (WHERE (pmtnum_254L IS NULL OR isnan(pmtnum_254L))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'price_1097A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (price_1097A IS NULL OR isnan(price_1097A))) AS null_count, (count(*) FILTER (WHERE (price_1097A IS NULL OR isnan(price_1097A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_0' AS table_name, 'totalsettled_863A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (totalsettled_863A IS NULL OR isnan(totalsettled_863A))) AS null_count, (count(*) FILTER (WHERE (totalsettled_863A IS NULL OR isnan(totalsettled_863A))))::DOUBLE / count(*) AS null_share FROM static_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days30_165L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (days30_165L IS NULL OR isnan(days30_165L))) AS null_count, (count(*) FILTER (WHERE (days30_165L IS NULL OR isnan(days30_165L))))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days90_310L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (days90_310L IS NULL OR isnan(days90_310L))) AS null_count, (count(*) FILTER (WHERE (days90_310L IS NULL OR isnan(days90_310L))))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days120_123L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (days120_123L IS NULL OR isnan(days120_123L))) AS null_count, (count(*) FILTER (WHERE (days120_123L IS NULL OR isnan(days120_123L))))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days180_256L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (days180_256L IS NULL OR isnan(days180_256L))) AS null_count, (count(*) FILTER (WHERE (days180_256L IS NULL OR isnan(days180_256L))))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days360_512L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (days360_512L IS NULL OR isnan(days360_512L))) AS null_count, (count(*) FILTER (WHERE (days360_512L IS NULL OR isnan(days360_512L))))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'static_cb_0' AS table_name, 'description_5085714M' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE description_5085714M IS NULL) AS null_count, (count(*) FILTER (WHERE description_5085714M IS NULL))::DOUBLE / count(*) AS null_share FROM static_cb_0
UNION ALL
SELECT 'person_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'empl_employedfrom_271D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE empl_employedfrom_271D IS NULL) AS null_count, (count(*) FILTER (WHERE empl_employedfrom_271D IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'employername_160M' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE employername_160M IS NULL) AS null_count, (count(*) FILTER (WHERE employername_160M IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'familystate_447L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE familystate_447L IS NULL) AS null_count, (count(*) FILTER (WHERE familystate_447L IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'incometype_1044T' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE incometype_1044T IS NULL) AS null_count, (count(*) FILTER (WHERE incometype_1044T IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'mainoccupationinc_384A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (mainoccupationinc_384A IS NULL OR isnan(mainoccupationinc_384A))) AS null_count, (count(*) FILTER (WHERE (mainoccupationinc_384A IS NULL OR isnan(mainoccupationinc_384A))))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'person_1' AS table_name, 'safeguarantyflag_411L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE safeguarantyflag_411L IS NULL) AS null_count, (count(*) FILTER (WHERE safeguarantyflag_411L IS NULL))::DOUBLE / count(*) AS null_share FROM person_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'annuity_853A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (annuity_853A IS NULL OR isnan(annuity_853A))) AS null_count, (count(*) FILTER (WHERE (annuity_853A IS NULL OR isnan(annuity_853A))))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'creationdate_885D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE creationdate_885D IS NULL) AS null_count, (count(*) FILTER (WHERE creationdate_885D IS NULL))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'credamount_590A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (credamount_590A IS NULL OR isnan(credamount_590A))) AS null_count, (count(*) FILTER (WHERE (credamount_590A IS NULL OR isnan(credamount_590A))))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'mainoccupationinc_437A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (mainoccupationinc_437A IS NULL OR isnan(mainoccupationinc_437A))) AS null_count, (count(*) FILTER (WHERE (mainoccupationinc_437A IS NULL OR isnan(mainoccupationinc_437A))))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'applprev_1' AS table_name, 'status_219L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status_219L IS NULL) AS null_count, (count(*) FILTER (WHERE status_219L IS NULL))::DOUBLE / count(*) AS null_share FROM applprev_1
UNION ALL
SELECT 'other_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM other_1
UNION ALL
SELECT 'other_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM other_1
UNION ALL
SELECT 'other_1' AS table_name, 'amtdebitincoming_4809443A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amtdebitincoming_4809443A IS NULL OR isnan(amtdebitincoming_4809443A))) AS null_count, (count(*) FILTER (WHERE (amtdebitincoming_4809443A IS NULL OR isnan(amtdebitincoming_4809443A))))::DOUBLE / count(*) AS null_share FROM other_1
UNION ALL
SELECT 'other_1' AS table_name, 'amtdebitoutgoing_4809440A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amtdebitoutgoing_4809440A IS NULL OR isnan(amtdebitoutgoing_4809440A))) AS null_count, (count(*) FILTER (WHERE (amtdebitoutgoing_4809440A IS NULL OR isnan(amtdebitoutgoing_4809440A))))::DOUBLE / count(*) AS null_share FROM other_1
UNION ALL
SELECT 'other_1' AS table_name, 'amtdepositbalance_4809441A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amtdepositbalance_4809441A IS NULL OR isnan(amtdepositbalance_4809441A))) AS null_count, (count(*) FILTER (WHERE (amtdepositbalance_4809441A IS NULL OR isnan(amtdepositbalance_4809441A))))::DOUBLE / count(*) AS null_share FROM other_1
UNION ALL
SELECT 'other_1' AS table_name, 'amtdepositincoming_4809444A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amtdepositincoming_4809444A IS NULL OR isnan(amtdepositincoming_4809444A))) AS null_count, (count(*) FILTER (WHERE (amtdepositincoming_4809444A IS NULL OR isnan(amtdepositincoming_4809444A))))::DOUBLE / count(*) AS null_share FROM other_1
UNION ALL
SELECT 'deposit_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM deposit_1
UNION ALL
SELECT 'deposit_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM deposit_1
UNION ALL
SELECT 'deposit_1' AS table_name, 'amount_416A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amount_416A IS NULL OR isnan(amount_416A))) AS null_count, (count(*) FILTER (WHERE (amount_416A IS NULL OR isnan(amount_416A))))::DOUBLE / count(*) AS null_share FROM deposit_1
UNION ALL
SELECT 'deposit_1' AS table_name, 'contractenddate_991D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE contractenddate_991D IS NULL) AS null_count, (count(*) FILTER (WHERE contractenddate_991D IS NULL))::DOUBLE / count(*) AS null_share FROM deposit_1
UNION ALL
SELECT 'deposit_1' AS table_name, 'openingdate_313D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE openingdate_313D IS NULL) AS null_count, (count(*) FILTER (WHERE openingdate_313D IS NULL))::DOUBLE / count(*) AS null_share FROM deposit_1
UNION ALL
SELECT 'debitcard_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM debitcard_1
UNION ALL
SELECT 'debitcard_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM debitcard_1
UNION ALL
SELECT 'debitcard_1' AS table_name, 'last180dayaveragebalance_704A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last180dayaveragebalance_704A IS NULL) AS null_count, (count(*) FILTER (WHERE last180dayaveragebalance_704A IS NULL))::DOUBLE / count(*) AS null_share FROM debitcard_1
UNION ALL
SELECT 'debitcard_1' AS table_name, 'last180dayturnover_1134A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last180dayturnover_1134A IS NULL) AS null_count, (count(*) FILTER (WHERE last180dayturnover_1134A IS NULL))::DOUBLE / count(*) AS null_share FROM debitcard_1
UNION ALL
SELECT 'debitcard_1' AS table_name, 'last30dayturnover_651A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (last30dayturnover_651A IS NULL OR isnan(last30dayturnover_651A))) AS null_count, (count(*) FILTER (WHERE (last30dayturnover_651A IS NULL OR isnan(last30dayturnover_651A))))::DOUBLE / count(*) AS null_share FROM debitcard_1
UNION ALL
SELECT 'debitcard_1' AS table_name, 'openingdate_857D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE openingdate_857D IS NULL) AS null_count, (count(*) FILTER (WHERE openingdate_857D IS NULL))::DOUBLE / count(*) AS null_share FROM debitcard_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'dateofcredstart_739D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dateofcredstart_739D IS NULL) AS null_count, (count(*) FILTER (WHERE dateofcredstart_739D IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'debtoutstand_525A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (debtoutstand_525A IS NULL OR isnan(debtoutstand_525A))) AS null_count, (count(*) FILTER (WHERE (debtoutstand_525A IS NULL OR isnan(debtoutstand_525A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'debtoverdue_47A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (debtoverdue_47A IS NULL OR isnan(debtoverdue_47A))) AS null_count, (count(*) FILTER (WHERE (debtoverdue_47A IS NULL OR isnan(debtoverdue_47A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'dpdmax_139P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (dpdmax_139P IS NULL OR isnan(dpdmax_139P))) AS null_count, (count(*) FILTER (WHERE (dpdmax_139P IS NULL OR isnan(dpdmax_139P))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'financialinstitution_382M' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE financialinstitution_382M IS NULL) AS null_count, (count(*) FILTER (WHERE financialinstitution_382M IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'monthlyinstlamount_332A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (monthlyinstlamount_332A IS NULL OR isnan(monthlyinstlamount_332A))) AS null_count, (count(*) FILTER (WHERE (monthlyinstlamount_332A IS NULL OR isnan(monthlyinstlamount_332A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'numberofoverdueinstlmax_1039L' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (numberofoverdueinstlmax_1039L IS NULL OR isnan(numberofoverdueinstlmax_1039L))) AS null_count, (count(*) FILTER (WHERE (numberofoverdueinstlmax_1039L IS NULL OR isnan(numberofoverdueinstlmax_1039L))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'overdueamountmax2_14A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (overdueamountmax2_14A IS NULL OR isnan(overdueamountmax2_14A))) AS null_count, (count(*) FILTER (WHERE (overdueamountmax2_14A IS NULL OR isnan(overdueamountmax2_14A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'overdueamountmax_155A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (overdueamountmax_155A IS NULL OR isnan(overdueamountmax_155A))) AS null_count, (count(*) FILTER (WHERE (overdueamountmax_155A IS NULL OR isnan(overdueamountmax_155A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'totaloutstanddebtvalue_39A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (totaloutstanddebtvalue_39A IS NULL OR isnan(totaloutstanddebtvalue_39A))) AS null_count, (count(*) FILTER (WHERE (totaloutstanddebtvalue_39A IS NULL OR isnan(totaloutstanddebtvalue_39A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_a_1
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_1
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_1
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, 'dpdmax_851P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (dpdmax_851P IS NULL OR isnan(dpdmax_851P))) AS null_count, (count(*) FILTER (WHERE (dpdmax_851P IS NULL OR isnan(dpdmax_851P))))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_1
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, 'totalamount_881A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (totalamount_881A IS NULL OR isnan(totalamount_881A))) AS null_count, (count(*) FILTER (WHERE (totalamount_881A IS NULL OR isnan(totalamount_881A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_1
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_2
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_2
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, 'num_group2' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group2 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group2 IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_2
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, 'pmts_date_1107D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pmts_date_1107D IS NULL) AS null_count, (count(*) FILTER (WHERE pmts_date_1107D IS NULL))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_2
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, 'pmts_dpdvalue_108P' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (pmts_dpdvalue_108P IS NULL OR isnan(pmts_dpdvalue_108P))) AS null_count, (count(*) FILTER (WHERE (pmts_dpdvalue_108P IS NULL OR isnan(pmts_dpdvalue_108P))))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_2
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, 'pmts_pmtsoverdue_635A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (pmts_pmtsoverdue_635A IS NULL OR isnan(pmts_pmtsoverdue_635A))) AS null_count, (count(*) FILTER (WHERE (pmts_pmtsoverdue_635A IS NULL OR isnan(pmts_pmtsoverdue_635A))))::DOUBLE / count(*) AS null_share FROM credit_bureau_b_2
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, 'case_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE case_id IS NULL) AS null_count, (count(*) FILTER (WHERE case_id IS NULL))::DOUBLE / count(*) AS null_share FROM tax_registry_a_1
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, 'num_group1' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE num_group1 IS NULL) AS null_count, (count(*) FILTER (WHERE num_group1 IS NULL))::DOUBLE / count(*) AS null_share FROM tax_registry_a_1
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, 'amount_4527230A' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE (amount_4527230A IS NULL OR isnan(amount_4527230A))) AS null_count, (count(*) FILTER (WHERE (amount_4527230A IS NULL OR isnan(amount_4527230A))))::DOUBLE / count(*) AS null_share FROM tax_registry_a_1
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, 'name_4527232M' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name_4527232M IS NULL) AS null_count, (count(*) FILTER (WHERE name_4527232M IS NULL))::DOUBLE / count(*) AS null_share FROM tax_registry_a_1
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, 'recorddate_4527225D' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE recorddate_4527225D IS NULL) AS null_count, (count(*) FILTER (WHERE recorddate_4527225D IS NULL))::DOUBLE / count(*) AS null_share FROM tax_registry_a_1
