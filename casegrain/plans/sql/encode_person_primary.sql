-- Main applicant record with fixed codes for family state, income type and the flag.
WITH p AS (
  SELECT DISTINCT case_id, familystate_447L AS f, incometype_1044T AS i,
         nullif(mainoccupationinc_384A, 'NaN'::DOUBLE) AS mainoccupationinc_384A, safeguarantyflag_411L AS g
  FROM person_1 WHERE num_group1 = 0
), c AS (
  SELECT *,
    CASE f WHEN 'SINGLE' THEN 0 WHEN 'MARRIED' THEN 1 WHEN 'DIVORCED' THEN 2
           WHEN 'LIVING_WITH_PARTNER' THEN 3 WHEN 'WIDOWED' THEN 4 END::DOUBLE AS fc,
    CASE i WHEN 'SALARIED_GOVT' THEN 0 WHEN 'EMPLOYED' THEN 1 WHEN 'PRIVATE_SECTOR_EMPLOYEE' THEN 2
           WHEN 'RETIRED_PENSIONER' THEN 3 WHEN 'SELFEMPLOYED' THEN 4 WHEN 'OTHER' THEN 5
           WHEN 'HANDICAPPED_2' THEN 6 WHEN 'HANDICAPPED_3' THEN 7 END::DOUBLE AS ic
  FROM p
)
SELECT case_id, fc AS familystate_447L, ic AS incometype_1044T, mainoccupationinc_384A,
       CASE WHEN g IS NULL THEN NULL WHEN g THEN 1.0 ELSE 0.0 END AS safeguarantyflag_411L,
       (CASE WHEN f IS NOT NULL AND fc IS NULL THEN 1 ELSE 0 END
        + CASE WHEN i IS NOT NULL AND ic IS NULL THEN 1 ELSE 0 END)::INTEGER AS unknown_values
FROM c
