SELECT grp_nbr AS grpID, CAST(NULL AS VARCHAR) AS memberGID, CAST(NULL AS VARCHAR) AS memberID,
  CAST(NULL AS VARCHAR) AS coverageCode, mbr_nbr || ' ' AS memberNumberTarget, lst_nm AS lastName,
  fst_nm AS firstName, CAST(NULL AS VARCHAR) AS middleInitial, dob AS birthDate,
  CAST(NULL AS VARCHAR) AS maritalStatus, CAST(NULL AS VARCHAR) AS socialSecurityNumber,
  CAST(NULL AS VARCHAR) AS relationshipCodeTarget, gndr_cd AS gender, covrg_eff_dt AS coverageEffectiveDate,
  CAST(NULL AS VARCHAR) AS coverageEndDateTarget, pd_thru_dt AS paidThruDate, postl_addr_ln_1_nm AS homeAddress1,
  postl_addr_ln_2_nm AS homeAddress2, cty_nm AS homeCity, st_cd AS homeState, zip_cd AS homeZipCd,
  hom_phn_nbr AS homePhoneNumber, CAST(NULL AS VARCHAR) AS workPhoneNumber, CAST(NULL AS VARCHAR) AS subGroup,
  CAST(NULL AS VARCHAR) AS primaryDentistContactID, CAST(NULL AS VARCHAR) AS grpState,
  CAST(NULL AS VARCHAR) AS payThruDate, CAST(NULL AS VARCHAR) AS pendThruDate
FROM member_coverages
