-- uses: ruled_rows
, members AS (SELECT DISTINCT sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr, member_trace FROM ruled_rows),
policies AS (SELECT DISTINCT sub_id, corp_ent_cd, policy_trace, failed, failing_nodes FROM ruled_rows),
fired AS (
  SELECT unnest(policy_trace) AS rule_name FROM policies
  UNION ALL SELECT unnest(member_trace) FROM members
  UNION ALL SELECT unnest(coverage_trace) FROM ruled_rows),
counts AS (SELECT rule_name, count(*) AS firings FROM fired GROUP BY rule_name),
fails AS (SELECT 'C_PAY' AS rule_name, sum(failing_nodes) AS failures, count(*) AS policies_failed FROM policies WHERE failed),
rules AS (SELECT rule_name, level FROM rule_book WHERE enabled AND rule_group = 'extract')
SELECT r.rule_name, r.level, coalesce(c.firings, 0) AS firings, coalesce(f.failures, 0) AS failures,
  coalesce(f.policies_failed, 0) AS policies_failed
FROM rules r LEFT JOIN counts c USING (rule_name) LEFT JOIN fails f USING (rule_name)
