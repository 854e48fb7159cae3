SELECT sub_id AS subscriberID, corp_ent_cd AS corporationEntityCode, mbr_nbr AS memberNumber,
  CAST(count(*) AS INTEGER) AS coverage_count,
  list_transform(range(count(*)), lambda i: {'provider1': NULL::VARCHAR, 'provider2': NULL::VARCHAR, 'provider3': NULL::VARCHAR, 'provider4': NULL::VARCHAR, 'provider5': NULL::VARCHAR, 'provider6': NULL::VARCHAR, 'provider7': NULL::VARCHAR, 'provider8': NULL::VARCHAR}) AS blanks
FROM member_coverages
GROUP BY sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr
