-- Primary bureau contract per case.
SELECT DISTINCT case_id,
       nullif(debtoutstand_525A, 'NaN'::DOUBLE) AS debtoutstand_525A,
       nullif(debtoverdue_47A, 'NaN'::DOUBLE) AS debtoverdue_47A,
       nullif(totaloutstanddebtvalue_39A, 'NaN'::DOUBLE) AS totaloutstanddebtvalue_39A,
       nullif(overdueamountmax2_14A, 'NaN'::DOUBLE) AS overdueamountmax2_14A,
       nullif(overdueamountmax_155A, 'NaN'::DOUBLE) AS overdueamountmax_155A,
       nullif(monthlyinstlamount_332A, 'NaN'::DOUBLE) AS monthlyinstlamount_332A,
       nullif(dpdmax_139P, 'NaN'::DOUBLE) AS dpdmax_139P,
       nullif(numberofoverdueinstlmax_1039L, 'NaN'::DOUBLE) AS numberofoverdueinstlmax_1039L
FROM credit_bureau_a_1 WHERE num_group1 = 0
