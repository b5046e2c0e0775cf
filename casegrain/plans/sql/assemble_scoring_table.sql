-- Seven-satellite scoring assembly: approved count not filled, raw debt columns dropped.
WITH b AS (SELECT case_id, CASE WHEN WEEK_NUM >= 52 THEN WEEK_NUM % 52 ELSE WEEK_NUM END AS WEEK_NUM FROM case_base WHERE target IS NULL),
s AS (SELECT DISTINCT case_id, nullif(actualdpdtolerance_344P, 'NaN'::DOUBLE) AS actualdpdtolerance_344P, nullif(amtinstpaidbefduel24m_4187115A, 'NaN'::DOUBLE) AS amtinstpaidbefduel24m_4187115A, nullif(annuity_780A, 'NaN'::DOUBLE) AS annuity_780A, nullif(credamount_770A, 'NaN'::DOUBLE) AS credamount_770A, nullif(disbursedcredamount_1113A, 'NaN'::DOUBLE) AS disbursedcredamount_1113A, nullif(eir_270L, 'NaN'::DOUBLE) AS eir_270L, nullif(currdebt_22A, 'NaN'::DOUBLE) AS currdebt_22A, nullif(currdebtcredtyperange_828A, 'NaN'::DOUBLE) AS currdebtcredtyperange_828A, nullif(totalsettled_863A, 'NaN'::DOUBLE) AS totalsettled_863A, nullif(pmtnum_254L, 'NaN'::DOUBLE) AS pmtnum_254L FROM static_0),
cb AS (SELECT case_id, nullif(days30_165L, 'NaN'::DOUBLE) AS days30_165L,
              nullif(days90_310L, 'NaN'::DOUBLE) - nullif(days30_165L, 'NaN'::DOUBLE) AS "days30-90",
              nullif(days120_123L, 'NaN'::DOUBLE) - nullif(days90_310L, 'NaN'::DOUBLE) AS "days90-120",
              nullif(days180_256L, 'NaN'::DOUBLE) - nullif(days120_123L, 'NaN'::DOUBLE) AS "days120-180",
              nullif(days360_512L, 'NaN'::DOUBLE) - nullif(days180_256L, 'NaN'::DOUBLE) AS "days180-360" FROM static_cb_0),
p AS (SELECT DISTINCT case_id,
        CASE familystate_447L WHEN 'SINGLE' THEN 0 WHEN 'MARRIED' THEN 1 WHEN 'DIVORCED' THEN 2
             WHEN 'LIVING_WITH_PARTNER' THEN 3 WHEN 'WIDOWED' THEN 4 END::DOUBLE AS familystate_447L,
        CASE incometype_1044T WHEN 'SALARIED_GOVT' THEN 0 WHEN 'EMPLOYED' THEN 1 WHEN 'PRIVATE_SECTOR_EMPLOYEE' THEN 2
             WHEN 'RETIRED_PENSIONER' THEN 3 WHEN 'SELFEMPLOYED' THEN 4 WHEN 'OTHER' THEN 5
             WHEN 'HANDICAPPED_2' THEN 6 WHEN 'HANDICAPPED_3' THEN 7 END::DOUBLE AS incometype_1044T,
        nullif(mainoccupationinc_384A, 'NaN'::DOUBLE) AS mainoccupationinc_384A,
        CASE WHEN safeguarantyflag_411L IS NULL THEN NULL WHEN safeguarantyflag_411L THEN 1.0 ELSE 0.0 END AS safeguarantyflag_411L
      FROM person_1 WHERE num_group1 = 0),
a AS (SELECT DISTINCT * FROM applprev_1),
n AS (SELECT case_id, count(*) AS approved FROM a WHERE status_219L = 'A' GROUP BY case_id),
ap AS (SELECT a.case_id, nullif(a.mainoccupationinc_437A, 'NaN'::DOUBLE) AS mainoccupationinc_437A, n.approved::BIGINT AS approved_applications
       FROM a LEFT JOIN n USING (case_id) WHERE a.num_group1 = 0),
d AS (SELECT t.case_id, t.deposit FROM (SELECT case_id, sum(coalesce(nullif(amount_416A, 'NaN'::DOUBLE), 0)) AS deposit FROM deposit_1 GROUP BY case_id) t
      WHERE t.case_id IN (SELECT case_id FROM deposit_1 WHERE num_group1 = 0)),
o AS (SELECT case_id, nullif(amtdebitincoming_4809443A, 'NaN'::DOUBLE) AS amtdebitincoming_4809443A, nullif(amtdebitoutgoing_4809440A, 'NaN'::DOUBLE) AS amtdebitoutgoing_4809440A,
             nullif(amtdepositbalance_4809441A, 'NaN'::DOUBLE) AS amtdepositbalance_4809441A, nullif(amtdepositincoming_4809444A, 'NaN'::DOUBLE) AS amtdepositincoming_4809444A
      FROM other_1 WHERE num_group1 = 0),
c AS (SELECT DISTINCT case_id, nullif(debtoutstand_525A, 'NaN'::DOUBLE) AS debtoutstand_525A, nullif(debtoverdue_47A, 'NaN'::DOUBLE) AS debtoverdue_47A
      FROM credit_bureau_a_1 WHERE num_group1 = 0)
SELECT b.*,
       s.actualdpdtolerance_344P, s.amtinstpaidbefduel24m_4187115A, s.annuity_780A, s.credamount_770A, s.disbursedcredamount_1113A, s.eir_270L, CASE WHEN s.currdebt_22A IS NULL THEN s.currdebtcredtyperange_828A ELSE s.currdebt_22A END AS current_debt, s.totalsettled_863A, s.pmtnum_254L,
       cb.days30_165L, cb."days30-90", cb."days90-120", cb."days120-180", cb."days180-360",
       p.familystate_447L, p.incometype_1044T, p.mainoccupationinc_384A, p.safeguarantyflag_411L,
       ap.mainoccupationinc_437A, ap.approved_applications, d.deposit,
       o.amtdebitincoming_4809443A, o.amtdebitoutgoing_4809440A, o.amtdepositbalance_4809441A, o.amtdepositincoming_4809444A,
       c.debtoutstand_525A, c.debtoverdue_47A
FROM b
LEFT JOIN s USING (case_id) LEFT JOIN cb USING (case_id) LEFT JOIN p USING (case_id) LEFT JOIN ap USING (case_id)
LEFT JOIN d USING (case_id) LEFT JOIN o USING (case_id) LEFT JOIN c USING (case_id)
