SELECT DISTINCT sub_id, corp_ent_cd, 'XX' AS grpState, CAST(NULL AS VARCHAR) AS memberID,
  CAST(NULL AS VARCHAR) AS memberGID, 1 AS rules_fired
FROM member_coverages
