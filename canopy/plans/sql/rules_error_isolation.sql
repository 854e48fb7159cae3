-- uses: ruled_rows
, members AS (SELECT DISTINCT sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr, maritalStatus FROM ruled_rows),
marital AS (SELECT sub_id, corp_ent_cd, count(maritalStatus) AS marital_set FROM members GROUP BY sub_id, corp_ent_cd)
SELECT r.sub_id, r.corp_ent_cd, max(r.ruleError) AS ruleError, count(*) AS coverages,
  count(r.payThruDate) AS pay_set, max(m.marital_set) AS marital_set
FROM ruled_rows r JOIN marital m USING (sub_id, corp_ent_cd)
GROUP BY r.sub_id, r.corp_ent_cd
