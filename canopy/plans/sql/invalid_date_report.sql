WITH pairs AS (
  SELECT 'dob' AS column_name, dob AS value FROM member_coverages
  UNION ALL SELECT 'covrg_eff_dt' AS column_name, covrg_eff_dt AS value FROM member_coverages
  UNION ALL SELECT 'covrg_end_dt' AS column_name, covrg_end_dt AS value FROM member_coverages
  UNION ALL SELECT 'pd_thru_dt' AS column_name, pd_thru_dt AS value FROM member_coverages
),
valid_dates AS (
  SELECT *, coalesce(regexp_full_match(covrg_eff_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(covrg_eff_dt, '%Y-%m-%d') IS NOT NULL, false) AS eff_ok,
            coalesce(regexp_full_match(covrg_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(covrg_end_dt, '%Y-%m-%d') IS NOT NULL, false) AS end_ok
  FROM member_coverages
),
ebs AS (SELECT count(*) FILTER (WHERE eff_ok AND end_ok AND TRY_CAST(covrg_end_dt AS DATE) < TRY_CAST(covrg_eff_dt AS DATE)) AS n FROM valid_dates),
names AS (SELECT * FROM (VALUES ('dob'), ('covrg_eff_dt'), ('covrg_end_dt'), ('pd_thru_dt')) t(column_name))
SELECT n.column_name, count(p.value) AS non_null,
  count(p.value) FILTER (WHERE NOT coalesce(regexp_full_match(p.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p.value, '%Y-%m-%d') IS NOT NULL, false)) AS invalid,
  count(p.value) FILTER (WHERE p.value = '9999-12-31') AS sentinel,
  CASE WHEN n.column_name = 'covrg_end_dt' THEN (SELECT n FROM ebs) END AS end_before_start
FROM names n LEFT JOIN pairs p USING (column_name)
GROUP BY n.column_name
