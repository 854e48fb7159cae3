SELECT sub_id AS subscriberID, corp_ent_cd AS corporationEntityCode, mbr_nbr AS memberNumber,
  mbr_nbr AS memberNumberTarget, lst_nm AS lastName, fst_nm AS firstName, mid_nm AS middleName,
  CAST(NULL AS VARCHAR) AS middleInitial, dob AS birthDate, relshp_cd AS relationshipCodeSource,
  CAST(NULL AS VARCHAR) AS relationshipCodeTarget, gndr_cd AS gender, CAST(NULL AS VARCHAR) AS maritalStatus,
  CAST(NULL AS VARCHAR) AS socialSecurityNumber, hom_phn_nbr AS homePhoneNumber,
  CAST(NULL AS VARCHAR) AS workPhoneNumber, postl_addr_ln_1_nm AS homeAddress1, postl_addr_ln_2_nm AS homeAddress2,
  cty_nm AS homeCity, st_cd AS homeState, zip_cd AS homeZipCd, CAST([] AS VARCHAR[]) AS rulesTriggered,
  CAST(count(*) AS INTEGER) AS coverage_count
FROM member_coverages
GROUP BY sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr
