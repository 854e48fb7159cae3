SELECT sub_id AS subscriberID, mbr_nbr AS memberNumber, grp_nbr AS grpID,
  [{'provider1': NULL::VARCHAR, 'provider2': NULL::VARCHAR, 'provider3': NULL::VARCHAR, 'provider4': NULL::VARCHAR, 'provider5': NULL::VARCHAR, 'provider6': NULL::VARCHAR, 'provider7': NULL::VARCHAR, 'provider8': NULL::VARCHAR}] AS providers
FROM member_coverages
