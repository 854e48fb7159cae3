-- uses: ruled_rows
SELECT sub_id AS subscriberID, corp_ent_cd AS corporationEntityCode, grpState, memberID || '   ' AS memberID,
  memberGID, array_to_string(policy_trace, ',') AS rulesTriggeredPolicy, mbr_nbr AS memberNumber,
  lst_nm AS lastName, fst_nm AS firstName, mid_nm AS middleName, middleInitial, dob AS birthDate,
  relationshipCodeTarget, relshp_cd AS relationshipCodeSource, gndr_cd AS gender,
  hom_phn_nbr AS homePhoneNumber, CAST(NULL AS VARCHAR) AS workPhoneNumber,
  postl_addr_ln_1_nm AS homeAddress1, cty_nm AS homeCity, st_cd AS homeState, zip_cd AS homeZipCd,
  CAST(NULL AS VARCHAR) AS socialSecurityNumber, maritalStatus, coverageCode,
  covrg_eff_dt AS coverageEffectiveDate, covrg_end_dt AS coverageEndDateSource, coverageEndDateTarget,
  pd_thru_dt AS paidThruDate, payThruDate, pendThruDate, array_to_string(coverage_trace, ',') AS rulesTriggeredCoverage,
  grp_nbr AS grpID, plcy_fam_compnt_cd AS policyFamilyComponentCode, grp_nbr AS groupNumberSource,
  sect_nbr AS sectionNumberSource, CAST(NULL AS VARCHAR) AS primaryDentistContactID,
  mbr_nbr || ' ' AS memberNumberTarget, array_to_string(member_trace, ',') AS rulesTriggeredMember
FROM ruled_rows
