-- shared: WITH clauses used by other reference queries.
WITH winners AS (
  SELECT sub_id, corp_ent_cd, arg_max(delivery_id, (sent_at, delivery_id, change_kind)) AS win_id,
    arg_max(sent_at, (sent_at, delivery_id, change_kind)) AS win_sent,
    arg_max(change_kind, (sent_at, delivery_id, change_kind)) AS win_kind
  FROM enrollment_deliveries GROUP BY sub_id, corp_ent_cd
),
delivered AS (
  SELECT DISTINCT e.delivery_id, e.grp_nbr, e.sub_id, e.plcy_fam_compnt_cd, e.mbr_nbr, e.lst_nm, e.fst_nm, e.mid_nm, e.dob,
    e.relshp_cd, e.gndr_cd, e.covrg_eff_dt, e.covrg_end_dt, e.pd_thru_dt, e.postl_addr_ln_1_nm, e.postl_addr_ln_2_nm,
    e.cty_nm, e.st_cd, e.zip_cd, e.hom_phn_nbr, e.sect_nbr, e.corp_ent_cd, e.src_sys_nm, e.qlfy_hlth_pln_id, e.lob_cd
  FROM enrollment_deliveries e JOIN winners w ON e.sub_id = w.sub_id AND e.corp_ent_cd = w.corp_ent_cd
    AND e.delivery_id = w.win_id AND e.sent_at = w.win_sent AND e.change_kind = w.win_kind WHERE w.win_kind = 'FULL'
),
current_rows AS (
  SELECT m.*, 'snapshot' AS source, CAST(NULL AS BIGINT) AS delivery_id FROM member_coverages m
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.sub_id = m.sub_id AND w.corp_ent_cd = m.corp_ent_cd)
  UNION ALL
  SELECT grp_nbr, sub_id, plcy_fam_compnt_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, covrg_eff_dt,
    covrg_end_dt, pd_thru_dt, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr, sect_nbr,
    corp_ent_cd, src_sys_nm, qlfy_hlth_pln_id, lob_cd, 'delivery' AS source, delivery_id
  FROM delivered
)
