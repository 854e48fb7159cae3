WITH m AS (SELECT sub_id, corp_ent_cd, count(*) AS n FROM member_coverages GROUP BY sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr),
p AS (SELECT sub_id, corp_ent_cd, sum(n) AS coverages, count(*) AS members FROM m GROUP BY sub_id, corp_ent_cd),
r AS (SELECT *, row_number() OVER (ORDER BY coverages DESC, sub_id, corp_ent_cd) AS rank FROM p)
SELECT CAST(rank AS INTEGER) AS rank, sub_id, corp_ent_cd, CAST(coverages AS BIGINT) AS coverages, CAST(members AS INTEGER) AS members FROM r WHERE rank <= 20
