SELECT sub_id, corp_ent_cd, mbr_nbr, covrg_end_dt, coalesce(covrg_end_dt, '9999-12-31') AS coverageEndDateTarget,
  CASE WHEN covrg_end_dt IS NULL THEN 'C_OPEN_END' ELSE 'C_COPY_END' END AS fired
FROM member_coverages
