WITH p AS (SELECT DISTINCT sub_id, corp_ent_cd FROM member_coverages),
r AS (SELECT *, row_number() OVER (ORDER BY sub_id, corp_ent_cd) AS position FROM p)
SELECT grp_nbr, sub_id, plcy_fam_compnt_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, covrg_eff_dt, covrg_end_dt, pd_thru_dt, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr, sect_nbr, corp_ent_cd, src_sys_nm, qlfy_hlth_pln_id, lob_cd FROM member_coverages JOIN r USING (sub_id, corp_ent_cd) WHERE position = 2732
