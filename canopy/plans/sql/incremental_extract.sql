-- uses: policy_winners
, src AS (SELECT * EXCLUDE (delivery_id) FROM delivered)
, checked AS (
  SELECT *,
    (pd_thru_dt IS NOT NULL
      AND NOT coalesce(regexp_full_match(pd_thru_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(pd_thru_dt, '%Y-%m-%d') IS NOT NULL, false)) AS pay_fail
  FROM src
),
policy_errors AS (SELECT sub_id, corp_ent_cd, bool_or(pay_fail) AS failed FROM checked GROUP BY sub_id, corp_ent_cd)
SELECT grp_nbr AS grpID, c.corp_ent_cd || '-' || c.sub_id AS memberGID, c.sub_id || '   ' AS memberID,
  CASE plcy_fam_compnt_cd WHEN 'A' THEN 'MED' WHEN 'B' THEN 'DEN' END AS coverageCode,
  mbr_nbr || ' ' AS memberNumberTarget, lst_nm AS lastName, fst_nm AS firstName,
  CASE WHEN mid_nm IS NOT NULL THEN substr(mid_nm, 1, 1) END AS middleInitial, dob AS birthDate,
  CASE WHEN relshp_cd = 'SP' AND NOT e.failed THEN 'M' END AS maritalStatus, CAST(NULL AS VARCHAR) AS socialSecurityNumber,
  CASE relshp_cd WHEN 'SB' THEN '01' WHEN 'SP' THEN '02' WHEN 'CH' THEN '03' WHEN 'OT' THEN '09' END AS relationshipCodeTarget,
  gndr_cd AS gender, covrg_eff_dt AS coverageEffectiveDate, coalesce(covrg_end_dt, '9999-12-31') AS coverageEndDateTarget,
  pd_thru_dt AS paidThruDate, postl_addr_ln_1_nm AS homeAddress1, postl_addr_ln_2_nm AS homeAddress2, cty_nm AS homeCity,
  st_cd AS homeState, zip_cd AS homeZipCd, hom_phn_nbr AS homePhoneNumber, CAST(NULL AS VARCHAR) AS workPhoneNumber,
  sect_nbr AS subGroup, CAST(NULL AS VARCHAR) AS primaryDentistContactID, CAST(NULL AS VARCHAR) AS grpState,
  CASE WHEN pd_thru_dt IS NOT NULL AND NOT pay_fail THEN strftime(TRY_CAST(pd_thru_dt AS DATE) + 31, '%Y-%m-%d') END AS payThruDate,
  CAST(NULL AS VARCHAR) AS pendThruDate
FROM checked c JOIN policy_errors e USING (sub_id, corp_ent_cd)
