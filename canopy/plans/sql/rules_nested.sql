SELECT sub_id, corp_ent_cd, mbr_nbr, relshp_cd, plcy_fam_compnt_cd,
  CASE WHEN relshp_cd = 'SP' THEN '02' END AS relationshipCodeTarget,
  CASE WHEN relshp_cd = 'SP' AND plcy_fam_compnt_cd = 'A' THEN 'FAM' END AS coverageCode
FROM member_coverages
