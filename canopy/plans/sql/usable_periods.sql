-- shared: WITH clauses used by other reference queries.
WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(covrg_eff_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(covrg_eff_dt, '%Y-%m-%d') AS DATE) END AS first_day,
    CASE WHEN covrg_end_dt IS NULL THEN DATE '9999-12-31'
         WHEN regexp_full_match(covrg_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(covrg_end_dt, '%Y-%m-%d') AS DATE) END AS last_day
  FROM member_coverages WHERE mbr_nbr IS NOT NULL
),
usable AS (SELECT * FROM dated WHERE first_day <= last_day)
