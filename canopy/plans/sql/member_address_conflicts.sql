WITH versions AS (
  SELECT sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr, count(*) AS n FROM member_coverages WHERE mbr_nbr IS NOT NULL
  GROUP BY sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr
),
addresses AS (
  SELECT sub_id, corp_ent_cd, mbr_nbr, count(*) AS a FROM (
    SELECT DISTINCT sub_id, corp_ent_cd, mbr_nbr, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd FROM versions)
  GROUP BY sub_id, corp_ent_cd, mbr_nbr
)
SELECT v.sub_id, v.corp_ent_cd, v.mbr_nbr, CAST(count(*) AS INTEGER) AS versions, sum(v.n) AS rows, CAST(max(a.a) AS INTEGER) AS addresses
FROM versions v JOIN addresses a USING (sub_id, corp_ent_cd, mbr_nbr)
GROUP BY v.sub_id, v.corp_ent_cd, v.mbr_nbr HAVING count(*) > 1
