-- uses: usable_periods
-- Days between two neighbouring changes of a member's periods have one set of groups; equal neighbours are joined.
, keyed AS (
  SELECT dense_rank() OVER (ORDER BY sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd) AS k, * FROM usable WHERE grp_nbr IS NOT NULL
),
edges AS (SELECT DISTINCT k, unnest([first_day, last_day + 1]) AS since FROM keyed),
stretches AS (SELECT k, since, lead(since) OVER (PARTITION BY k ORDER BY since) - 1 AS until FROM edges),
sets AS (
  SELECT s.k, since, until, list_sort(list(DISTINCT grp_nbr)) AS groups
  FROM stretches s JOIN keyed p ON p.k = s.k AND p.first_day <= s.since AND p.last_day >= s.until GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(until) OVER w = since - 1 AND lag(groups) OVER w = groups THEN 0 ELSE 1 END AS begins FROM sets WINDOW w AS (PARTITION BY k ORDER BY since)
),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY k ORDER BY since) AS run FROM marked WHERE len(groups) > 1),
names AS (SELECT DISTINCT k, sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd FROM keyed)
SELECT sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd, min(since) AS overlap_start, max(until) AS overlap_end, any_value(groups) AS groups, CAST(max(until) - min(since) + 1 AS INTEGER) AS days
FROM runs JOIN names USING (k) GROUP BY k, run, sub_id, corp_ent_cd, mbr_nbr, plcy_fam_compnt_cd
