-- uses: usable_periods
, months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2015-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m))
SELECT month, grp_nbr, count(DISTINCT (sub_id, corp_ent_cd, mbr_nbr)) AS members
FROM months JOIN usable ON first_day <= last_day(month) AND usable.last_day >= month
GROUP BY month, grp_nbr
