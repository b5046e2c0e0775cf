-- Null share of numeric case-grain columns and the one-third cut.
SELECT 'static_0' AS table_name, 'actualdpdtolerance_344P' AS column_name, (count(*) FILTER (WHERE (actualdpdtolerance_344P IS NULL OR isnan(actualdpdtolerance_344P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (actualdpdtolerance_344P IS NULL OR isnan(actualdpdtolerance_344P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'amtinstpaidbefduel24m_4187115A' AS column_name, (count(*) FILTER (WHERE (amtinstpaidbefduel24m_4187115A IS NULL OR isnan(amtinstpaidbefduel24m_4187115A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (amtinstpaidbefduel24m_4187115A IS NULL OR isnan(amtinstpaidbefduel24m_4187115A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'annuity_780A' AS column_name, (count(*) FILTER (WHERE (annuity_780A IS NULL OR isnan(annuity_780A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (annuity_780A IS NULL OR isnan(annuity_780A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'avgdpdtolclosure24_3658938P' AS column_name, (count(*) FILTER (WHERE (avgdpdtolclosure24_3658938P IS NULL OR isnan(avgdpdtolclosure24_3658938P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (avgdpdtolclosure24_3658938P IS NULL OR isnan(avgdpdtolclosure24_3658938P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'credamount_770A' AS column_name, (count(*) FILTER (WHERE (credamount_770A IS NULL OR isnan(credamount_770A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (credamount_770A IS NULL OR isnan(credamount_770A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'currdebt_22A' AS column_name, (count(*) FILTER (WHERE (currdebt_22A IS NULL OR isnan(currdebt_22A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (currdebt_22A IS NULL OR isnan(currdebt_22A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'currdebtcredtyperange_828A' AS column_name, (count(*) FILTER (WHERE (currdebtcredtyperange_828A IS NULL OR isnan(currdebtcredtyperange_828A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (currdebtcredtyperange_828A IS NULL OR isnan(currdebtcredtyperange_828A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'disbursedcredamount_1113A' AS column_name, (count(*) FILTER (WHERE (disbursedcredamount_1113A IS NULL OR isnan(disbursedcredamount_1113A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (disbursedcredamount_1113A IS NULL OR isnan(disbursedcredamount_1113A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'eir_270L' AS column_name, (count(*) FILTER (WHERE (eir_270L IS NULL OR isnan(eir_270L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (eir_270L IS NULL OR isnan(eir_270L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'maxannuity_159A' AS column_name, (count(*) FILTER (WHERE (maxannuity_159A IS NULL OR isnan(maxannuity_159A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (maxannuity_159A IS NULL OR isnan(maxannuity_159A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'maxdebt4_972A' AS column_name, (count(*) FILTER (WHERE (maxdebt4_972A IS NULL OR isnan(maxdebt4_972A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (maxdebt4_972A IS NULL OR isnan(maxdebt4_972A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'maxdpdlast12m_727P' AS column_name, (count(*) FILTER (WHERE (maxdpdlast12m_727P IS NULL OR isnan(maxdpdlast12m_727P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (maxdpdlast12m_727P IS NULL OR isnan(maxdpdlast12m_727P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'maxdpdlast24m_143P' AS column_name, (count(*) FILTER (WHERE (maxdpdlast24m_143P IS NULL OR isnan(maxdpdlast24m_143P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (maxdpdlast24m_143P IS NULL OR isnan(maxdpdlast24m_143P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'maxdpdtolerance_374P' AS column_name, (count(*) FILTER (WHERE (maxdpdtolerance_374P IS NULL OR isnan(maxdpdtolerance_374P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (maxdpdtolerance_374P IS NULL OR isnan(maxdpdtolerance_374P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'numinstlswithdpd10_728L' AS column_name, (count(*) FILTER (WHERE (numinstlswithdpd10_728L IS NULL OR isnan(numinstlswithdpd10_728L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (numinstlswithdpd10_728L IS NULL OR isnan(numinstlswithdpd10_728L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'numrejects9m_859L' AS column_name, (count(*) FILTER (WHERE (numrejects9m_859L IS NULL OR isnan(numrejects9m_859L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (numrejects9m_859L IS NULL OR isnan(numrejects9m_859L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'pctinstlsallpaidlate1d_3546856L' AS column_name, (count(*) FILTER (WHERE (pctinstlsallpaidlate1d_3546856L IS NULL OR isnan(pctinstlsallpaidlate1d_3546856L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (pctinstlsallpaidlate1d_3546856L IS NULL OR isnan(pctinstlsallpaidlate1d_3546856L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'pmtnum_254L' AS column_name, (count(*) FILTER (WHERE (pmtnum_254L IS NULL OR isnan(pmtnum_254L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (pmtnum_254L IS NULL OR isnan(pmtnum_254L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'price_1097A' AS column_name, (count(*) FILTER (WHERE (price_1097A IS NULL OR isnan(price_1097A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (price_1097A IS NULL OR isnan(price_1097A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_0' AS table_name, 'totalsettled_863A' AS column_name, (count(*) FILTER (WHERE (totalsettled_863A IS NULL OR isnan(totalsettled_863A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (totalsettled_863A IS NULL OR isnan(totalsettled_863A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_0)
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days30_165L' AS column_name, (count(*) FILTER (WHERE (days30_165L IS NULL OR isnan(days30_165L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (days30_165L IS NULL OR isnan(days30_165L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_cb_0)
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days90_310L' AS column_name, (count(*) FILTER (WHERE (days90_310L IS NULL OR isnan(days90_310L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (days90_310L IS NULL OR isnan(days90_310L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_cb_0)
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days120_123L' AS column_name, (count(*) FILTER (WHERE (days120_123L IS NULL OR isnan(days120_123L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (days120_123L IS NULL OR isnan(days120_123L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_cb_0)
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days180_256L' AS column_name, (count(*) FILTER (WHERE (days180_256L IS NULL OR isnan(days180_256L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (days180_256L IS NULL OR isnan(days180_256L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_cb_0)
UNION ALL
SELECT 'static_cb_0' AS table_name, 'days360_512L' AS column_name, (count(*) FILTER (WHERE (days360_512L IS NULL OR isnan(days360_512L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (days360_512L IS NULL OR isnan(days360_512L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM static_cb_0)
UNION ALL
SELECT 'other_1' AS table_name, 'amtdebitincoming_4809443A' AS column_name, (count(*) FILTER (WHERE (amtdebitincoming_4809443A IS NULL OR isnan(amtdebitincoming_4809443A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (amtdebitincoming_4809443A IS NULL OR isnan(amtdebitincoming_4809443A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM other_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'other_1' AS table_name, 'amtdebitoutgoing_4809440A' AS column_name, (count(*) FILTER (WHERE (amtdebitoutgoing_4809440A IS NULL OR isnan(amtdebitoutgoing_4809440A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (amtdebitoutgoing_4809440A IS NULL OR isnan(amtdebitoutgoing_4809440A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM other_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'other_1' AS table_name, 'amtdepositbalance_4809441A' AS column_name, (count(*) FILTER (WHERE (amtdepositbalance_4809441A IS NULL OR isnan(amtdepositbalance_4809441A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (amtdepositbalance_4809441A IS NULL OR isnan(amtdepositbalance_4809441A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM other_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'other_1' AS table_name, 'amtdepositincoming_4809444A' AS column_name, (count(*) FILTER (WHERE (amtdepositincoming_4809444A IS NULL OR isnan(amtdepositincoming_4809444A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (amtdepositincoming_4809444A IS NULL OR isnan(amtdepositincoming_4809444A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM other_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'debtoutstand_525A' AS column_name, (count(*) FILTER (WHERE (debtoutstand_525A IS NULL OR isnan(debtoutstand_525A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (debtoutstand_525A IS NULL OR isnan(debtoutstand_525A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'debtoverdue_47A' AS column_name, (count(*) FILTER (WHERE (debtoverdue_47A IS NULL OR isnan(debtoverdue_47A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (debtoverdue_47A IS NULL OR isnan(debtoverdue_47A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'dpdmax_139P' AS column_name, (count(*) FILTER (WHERE (dpdmax_139P IS NULL OR isnan(dpdmax_139P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (dpdmax_139P IS NULL OR isnan(dpdmax_139P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'monthlyinstlamount_332A' AS column_name, (count(*) FILTER (WHERE (monthlyinstlamount_332A IS NULL OR isnan(monthlyinstlamount_332A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (monthlyinstlamount_332A IS NULL OR isnan(monthlyinstlamount_332A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'numberofoverdueinstlmax_1039L' AS column_name, (count(*) FILTER (WHERE (numberofoverdueinstlmax_1039L IS NULL OR isnan(numberofoverdueinstlmax_1039L))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (numberofoverdueinstlmax_1039L IS NULL OR isnan(numberofoverdueinstlmax_1039L))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'overdueamountmax2_14A' AS column_name, (count(*) FILTER (WHERE (overdueamountmax2_14A IS NULL OR isnan(overdueamountmax2_14A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (overdueamountmax2_14A IS NULL OR isnan(overdueamountmax2_14A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'overdueamountmax_155A' AS column_name, (count(*) FILTER (WHERE (overdueamountmax_155A IS NULL OR isnan(overdueamountmax_155A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (overdueamountmax_155A IS NULL OR isnan(overdueamountmax_155A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, 'totaloutstanddebtvalue_39A' AS column_name, (count(*) FILTER (WHERE (totaloutstanddebtvalue_39A IS NULL OR isnan(totaloutstanddebtvalue_39A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (totaloutstanddebtvalue_39A IS NULL OR isnan(totaloutstanddebtvalue_39A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_a_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, 'dpdmax_851P' AS column_name, (count(*) FILTER (WHERE (dpdmax_851P IS NULL OR isnan(dpdmax_851P))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (dpdmax_851P IS NULL OR isnan(dpdmax_851P))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_b_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, 'totalamount_881A' AS column_name, (count(*) FILTER (WHERE (totalamount_881A IS NULL OR isnan(totalamount_881A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (totalamount_881A IS NULL OR isnan(totalamount_881A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM credit_bureau_b_1 WHERE num_group1 = 0)
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, 'amount_4527230A' AS column_name, (count(*) FILTER (WHERE (amount_4527230A IS NULL OR isnan(amount_4527230A))))::DOUBLE / count(*) AS null_share, 3 * count(*) FILTER (WHERE (amount_4527230A IS NULL OR isnan(amount_4527230A))) <= count(*) AS kept FROM (SELECT DISTINCT * FROM tax_registry_a_1 WHERE num_group1 = 0)
