WITH p AS (SELECT sub_id, corp_ent_cd, count(*) AS coverages FROM member_coverages GROUP BY sub_id, corp_ent_cd),
r AS (SELECT *, row_number() OVER (ORDER BY sub_id, corp_ent_cd) AS position FROM p)
SELECT sub_id, corp_ent_cd, CAST(position AS INTEGER) AS position, coverages FROM r WHERE position <= 2732
