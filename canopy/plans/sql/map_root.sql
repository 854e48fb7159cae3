WITH members AS (
  SELECT sub_id, corp_ent_cd, count(*) AS n FROM member_coverages GROUP BY sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr
)
SELECT sub_id AS subscriberID, corp_ent_cd AS corporationEntityCode, CAST(NULL AS VARCHAR) AS memberID,
  CAST(NULL AS VARCHAR) AS memberGID, CAST(NULL AS VARCHAR) AS grpState, CAST([] AS VARCHAR[]) AS rulesTriggered,
  CAST(count(*) AS INTEGER) AS member_count, CAST(sum(n) AS INTEGER) AS coverage_count
FROM members GROUP BY sub_id, corp_ent_cd
