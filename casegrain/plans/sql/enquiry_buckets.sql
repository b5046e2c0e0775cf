-- Enquiry counts as the 30-day count and the differences between consecutive windows.
SELECT case_id, nullif(days30_165L, 'NaN'::DOUBLE) AS days30_165L,
       nullif(days90_310L, 'NaN'::DOUBLE) - nullif(days30_165L, 'NaN'::DOUBLE) AS "days30-90",
       nullif(days120_123L, 'NaN'::DOUBLE) - nullif(days90_310L, 'NaN'::DOUBLE) AS "days90-120",
       nullif(days180_256L, 'NaN'::DOUBLE) - nullif(days120_123L, 'NaN'::DOUBLE) AS "days120-180",
       nullif(days360_512L, 'NaN'::DOUBLE) - nullif(days180_256L, 'NaN'::DOUBLE) AS "days180-360"
FROM static_cb_0
