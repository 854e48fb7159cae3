-- uses: ruled_rows
SELECT sub_id, corp_ent_cd, mbr_nbr, memberID, memberGID, grpState, middleInitial, relationshipCodeTarget,
  maritalStatus, coverageCode, subGroup, coverageEndDateTarget, payThruDate, pendThruDate, ruleError
FROM ruled_rows
