-- uses: ruled_rows
SELECT grp_nbr AS grpID, memberGID, memberID || '   ' AS memberID, coverageCode,
  mbr_nbr || ' ' AS memberNumberTarget, lst_nm AS lastName, fst_nm AS firstName, middleInitial,
  dob AS birthDate, maritalStatus, CAST(NULL AS VARCHAR) AS socialSecurityNumber, relationshipCodeTarget,
  gndr_cd AS gender, covrg_eff_dt AS coverageEffectiveDate, coverageEndDateTarget, pd_thru_dt AS paidThruDate,
  postl_addr_ln_1_nm AS homeAddress1, postl_addr_ln_2_nm AS homeAddress2, cty_nm AS homeCity,
  st_cd AS homeState, zip_cd AS homeZipCd, hom_phn_nbr AS homePhoneNumber,
  CAST(NULL AS VARCHAR) AS workPhoneNumber, subGroup, CAST(NULL AS VARCHAR) AS primaryDentistContactID,
  grpState, payThruDate, pendThruDate
FROM ruled_rows
