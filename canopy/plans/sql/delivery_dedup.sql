SELECT delivery_id, sent_at, min(received_at) AS received_at, change_kind, sub_id, corp_ent_cd, count(*) AS rows_total,
  count(DISTINCT (grp_nbr, plcy_fam_compnt_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, covrg_eff_dt, covrg_end_dt, pd_thru_dt,
    postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr, sect_nbr, src_sys_nm, qlfy_hlth_pln_id, lob_cd)) AS rows_distinct
FROM enrollment_deliveries GROUP BY delivery_id, sent_at, change_kind, sub_id, corp_ent_cd
