WITH k AS (SELECT sub_id, corp_ent_cd, count(*) AS n FROM member_coverages GROUP BY sub_id, corp_ent_cd)
SELECT sub_id, list(corp_ent_cd ORDER BY corp_ent_cd NULLS FIRST) AS entities, sum(n) AS rows
FROM k GROUP BY sub_id HAVING count(*) >= 2
