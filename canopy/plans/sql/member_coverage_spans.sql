-- uses: usable_periods
-- A span starts on a first day that no other period covers or adjoins from before; its rows are those up to the next such day.
, keyed AS (
  SELECT dense_rank() OVER (ORDER BY sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd) AS k, * FROM usable
),
starts AS (
  SELECT DISTINCT k, first_day AS span_start FROM keyed a
  WHERE NOT EXISTS (SELECT 1 FROM keyed b WHERE b.k = a.k AND b.first_day < a.first_day AND b.last_day - a.first_day >= -1)
),
spans AS (
  SELECT a.k, s.span_start, max(a.last_day) AS span_end, count(*) AS periods
  FROM keyed a ASOF JOIN starts s ON a.k = s.k AND a.first_day >= s.span_start GROUP BY a.k, s.span_start
),
names AS (SELECT DISTINCT k, sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd FROM keyed)
SELECT sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd, span_start, span_end, periods,
  span_start - lag(span_end) OVER (PARTITION BY k ORDER BY span_start) - 1 AS gap_days
FROM spans JOIN names USING (k)
