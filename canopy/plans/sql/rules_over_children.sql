SELECT sub_id, corp_ent_cd, count(*) FILTER (WHERE covrg_end_dt IS NULL) AS open_coverages,
  count(*) FILTER (WHERE covrg_end_dt IS NULL) > 0 AS fired,
  CASE WHEN count(*) FILTER (WHERE covrg_end_dt IS NULL) > 0 THEN min(st_cd) END AS grpState
FROM member_coverages GROUP BY sub_id, corp_ent_cd
