WITH pairs AS (
  SELECT 'grp_nbr' AS column_name, grp_nbr AS value FROM member_coverages
  UNION ALL SELECT 'sub_id' AS column_name, sub_id AS value FROM member_coverages
  UNION ALL SELECT 'plcy_fam_compnt_cd' AS column_name, plcy_fam_compnt_cd AS value FROM member_coverages
  UNION ALL SELECT 'mbr_nbr' AS column_name, mbr_nbr AS value FROM member_coverages
  UNION ALL SELECT 'lst_nm' AS column_name, lst_nm AS value FROM member_coverages
  UNION ALL SELECT 'fst_nm' AS column_name, fst_nm AS value FROM member_coverages
  UNION ALL SELECT 'mid_nm' AS column_name, mid_nm AS value FROM member_coverages
  UNION ALL SELECT 'dob' AS column_name, dob AS value FROM member_coverages
  UNION ALL SELECT 'relshp_cd' AS column_name, relshp_cd AS value FROM member_coverages
  UNION ALL SELECT 'gndr_cd' AS column_name, gndr_cd AS value FROM member_coverages
  UNION ALL SELECT 'covrg_eff_dt' AS column_name, covrg_eff_dt AS value FROM member_coverages
  UNION ALL SELECT 'covrg_end_dt' AS column_name, covrg_end_dt AS value FROM member_coverages
  UNION ALL SELECT 'pd_thru_dt' AS column_name, pd_thru_dt AS value FROM member_coverages
  UNION ALL SELECT 'postl_addr_ln_1_nm' AS column_name, postl_addr_ln_1_nm AS value FROM member_coverages
  UNION ALL SELECT 'postl_addr_ln_2_nm' AS column_name, postl_addr_ln_2_nm AS value FROM member_coverages
  UNION ALL SELECT 'cty_nm' AS column_name, cty_nm AS value FROM member_coverages
  UNION ALL SELECT 'st_cd' AS column_name, st_cd AS value FROM member_coverages
  UNION ALL SELECT 'zip_cd' AS column_name, zip_cd AS value FROM member_coverages
  UNION ALL SELECT 'hom_phn_nbr' AS column_name, hom_phn_nbr AS value FROM member_coverages
  UNION ALL SELECT 'sect_nbr' AS column_name, sect_nbr AS value FROM member_coverages
  UNION ALL SELECT 'corp_ent_cd' AS column_name, corp_ent_cd AS value FROM member_coverages
  UNION ALL SELECT 'src_sys_nm' AS column_name, src_sys_nm AS value FROM member_coverages
  UNION ALL SELECT 'qlfy_hlth_pln_id' AS column_name, qlfy_hlth_pln_id AS value FROM member_coverages
  UNION ALL SELECT 'lob_cd' AS column_name, lob_cd AS value FROM member_coverages
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(value, ' *')) AS blanks,
  count(DISTINCT value) AS distinct_values
FROM pairs GROUP BY column_name
