-- uses: ruled_rows
SELECT sub_id, corp_ent_cd, mbr_nbr, covrg_eff_dt, policy_trace, member_trace, coverage_trace FROM ruled_rows
