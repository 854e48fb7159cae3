-- uses: policy_winners
, m AS (SELECT sub_id, corp_ent_cd, delivery_id, count(*) AS n FROM current_rows GROUP BY sub_id, corp_ent_cd, delivery_id, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr)
SELECT sub_id, corp_ent_cd, CAST(count(*) AS INTEGER) AS members, CAST(sum(n) AS INTEGER) AS coverages,
  max(delivery_id) AS last_delivery_id
FROM m GROUP BY sub_id, corp_ent_cd
