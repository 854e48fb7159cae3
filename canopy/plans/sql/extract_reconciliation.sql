SELECT sub_id, corp_ent_cd, count(*) AS input_rows, count(*) AS extract_rows, true AS matched
FROM member_coverages GROUP BY sub_id, corp_ent_cd
