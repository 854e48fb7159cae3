SELECT
  (SELECT count(*) FROM (SELECT DISTINCT sub_id, corp_ent_cd FROM member_coverages)) AS policies,
  (SELECT count(*) FROM (SELECT DISTINCT sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr FROM member_coverages)) AS members,
  (SELECT count(*) FROM member_coverages) AS coverages
