-- Primary previous application with its status coded.
SELECT DISTINCT case_id,
       nullif(annuity_853A, 'NaN'::DOUBLE) AS annuity_853A,
       nullif(credamount_590A, 'NaN'::DOUBLE) AS credamount_590A,
       nullif(mainoccupationinc_437A, 'NaN'::DOUBLE) AS mainoccupationinc_437A,
       CASE status_219L WHEN 'D' THEN 0 WHEN 'T' THEN 1 WHEN 'A' THEN 2 WHEN 'K' THEN 3 END::DOUBLE AS status_219L
FROM applprev_1 WHERE num_group1 = 0
