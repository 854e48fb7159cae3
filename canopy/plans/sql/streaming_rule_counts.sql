WITH deliveries AS (
  SELECT row_number() OVER () AS n, delivery_id, sent_at, change_kind, sub_id, corp_ent_cd, CAST(timezone('UTC', min(received_at)) AS DATE) AS received_date
  FROM enrollment_deliveries WHERE change_kind = 'FULL' GROUP BY delivery_id, sent_at, change_kind, sub_id, corp_ent_cd
),
d AS (
  SELECT DISTINCT n AS delivery_id, received_date, grp_nbr, e.sub_id, plcy_fam_compnt_cd, mbr_nbr, lst_nm, fst_nm,
    mid_nm, dob, relshp_cd, gndr_cd, covrg_eff_dt, covrg_end_dt, pd_thru_dt, postl_addr_ln_1_nm, postl_addr_ln_2_nm,
    cty_nm, st_cd, zip_cd, hom_phn_nbr, sect_nbr, e.corp_ent_cd, src_sys_nm, qlfy_hlth_pln_id, lob_cd
  FROM enrollment_deliveries e JOIN deliveries USING (delivery_id, sent_at, change_kind, sub_id, corp_ent_cd)
),
checked AS (
  SELECT *,
    (pd_thru_dt IS NOT NULL
      AND NOT coalesce(regexp_full_match(pd_thru_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(pd_thru_dt, '%Y-%m-%d') IS NOT NULL, false)) AS pay_fail
  FROM d
),
errs AS (SELECT delivery_id, sub_id, corp_ent_cd, bool_or(pay_fail) AS failed FROM checked GROUP BY delivery_id, sub_id, corp_ent_cd),
members AS (
  SELECT DISTINCT c.delivery_id, sub_id, corp_ent_cd, received_date, failed, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd,
    postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr
  FROM checked c JOIN errs USING (delivery_id, sub_id, corp_ent_cd)
),
fired AS (
  SELECT delivery_id, received_date, 'P_ID' AS rule_name FROM (SELECT DISTINCT delivery_id, sub_id, corp_ent_cd, received_date FROM checked)
  UNION ALL SELECT delivery_id, received_date, 'P_GID' FROM (SELECT DISTINCT delivery_id, sub_id, corp_ent_cd, received_date FROM checked)
  UNION ALL SELECT delivery_id, received_date, 'M_INITIAL' FROM members WHERE mid_nm IS NOT NULL
  UNION ALL SELECT delivery_id, received_date, 'M_RELATION' FROM members WHERE relshp_cd IN ('SB', 'SP', 'CH', 'OT')
  UNION ALL SELECT delivery_id, received_date, 'M_MARITAL' FROM members WHERE relshp_cd = 'SP' AND NOT failed
  UNION ALL SELECT delivery_id, received_date, 'C_OPEN_END' FROM checked WHERE covrg_end_dt IS NULL
  UNION ALL SELECT delivery_id, received_date, 'C_COPY_END' FROM checked WHERE covrg_end_dt IS NOT NULL
  UNION ALL SELECT delivery_id, received_date, 'C_SUBGROUP' FROM checked WHERE sect_nbr IS NOT NULL
  UNION ALL SELECT delivery_id, received_date, 'C_CODE_DEN' FROM checked WHERE plcy_fam_compnt_cd = 'B'
  UNION ALL SELECT delivery_id, received_date, 'C_CODE_MED' FROM checked WHERE plcy_fam_compnt_cd = 'A'
  UNION ALL SELECT delivery_id, received_date, 'C_PAY' FROM checked WHERE pd_thru_dt IS NOT NULL AND NOT pay_fail
)
SELECT received_date, rule_name, count(*) AS firings FROM fired GROUP BY received_date, rule_name
