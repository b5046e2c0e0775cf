-- Distinct values of the coded columns with frequencies and dictionary membership.
SELECT 'person_1' AS table_name, 'familystate_447L' AS column_name, familystate_447L AS value, count(*) AS rows,
       familystate_447L IN ('SINGLE', 'MARRIED', 'DIVORCED', 'LIVING_WITH_PARTNER', 'WIDOWED') AS known
FROM person_1 WHERE familystate_447L IS NOT NULL GROUP BY familystate_447L
UNION ALL
SELECT 'person_1', 'incometype_1044T', incometype_1044T, count(*),
       incometype_1044T IN ('SALARIED_GOVT', 'EMPLOYED', 'PRIVATE_SECTOR_EMPLOYEE', 'RETIRED_PENSIONER',
                            'SELFEMPLOYED', 'OTHER', 'HANDICAPPED_2', 'HANDICAPPED_3')
FROM person_1 WHERE incometype_1044T IS NOT NULL GROUP BY incometype_1044T
UNION ALL
SELECT 'applprev_1', 'status_219L', status_219L, count(*), status_219L IN ('D', 'T', 'A', 'K')
FROM applprev_1 WHERE status_219L IS NOT NULL GROUP BY status_219L
