SELECT sub_id AS subscriberID, mbr_nbr AS memberNumber, grp_nbr AS grpID, grp_nbr AS groupNumberSource,
  sect_nbr AS sectionNumberSource, plcy_fam_compnt_cd AS policyFamilyComponentCode,
  CAST(NULL AS VARCHAR) AS coverageCode, CAST(NULL AS VARCHAR) AS subGroup, covrg_eff_dt AS coverageEffectiveDate,
  covrg_end_dt AS coverageEndDateSource, CAST(NULL AS VARCHAR) AS coverageEndDateTarget, pd_thru_dt AS paidThruDate,
  CAST(NULL AS VARCHAR) AS payThruDate, CAST(NULL AS VARCHAR) AS pendThruDate,
  CAST(NULL AS VARCHAR) AS primaryDentistContactID, CAST([] AS VARCHAR[]) AS rulesTriggered
FROM member_coverages
