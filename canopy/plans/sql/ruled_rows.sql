-- shared: WITH clauses used by other reference queries.
-- One pass of the shipped rule group 'extract', computed row by row on the
-- flat enrollment rows. Only C_PAY can fail (its paid-through date must be a
-- valid date); a failing policy keeps every write of earlier rules, C_PAY
-- still sets its other coverages, and the later M_MARITAL skips it.
WITH checked AS (
  SELECT *,
    (pd_thru_dt IS NOT NULL
      AND NOT coalesce(regexp_full_match(pd_thru_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND try_strptime(pd_thru_dt, '%Y-%m-%d') IS NOT NULL, false)) AS pay_fail
  FROM member_coverages
),
policy_errors AS (
  SELECT sub_id, corp_ent_cd, bool_or(pay_fail) AS failed, count(*) FILTER (WHERE pay_fail) AS failing_nodes
  FROM checked GROUP BY sub_id, corp_ent_cd
),
ruled_rows AS (
  SELECT c.*,
    e.failed,
    e.failing_nodes,
    c.sub_id AS memberID,
    c.corp_ent_cd || '-' || c.sub_id AS memberGID,
    CAST(NULL AS VARCHAR) AS grpState,
    CASE WHEN c.mid_nm IS NOT NULL THEN substr(c.mid_nm, 1, 1) END AS middleInitial,
    CASE c.relshp_cd WHEN 'SB' THEN '01' WHEN 'SP' THEN '02' WHEN 'CH' THEN '03' WHEN 'OT' THEN '09' END AS relationshipCodeTarget,
    CASE WHEN c.relshp_cd = 'SP' AND NOT e.failed THEN 'M' END AS maritalStatus,
    CASE WHEN c.covrg_end_dt IS NULL THEN '9999-12-31' ELSE c.covrg_end_dt END AS coverageEndDateTarget,
    c.sect_nbr AS subGroup,
    CASE c.plcy_fam_compnt_cd WHEN 'A' THEN 'MED' WHEN 'B' THEN 'DEN' END AS coverageCode,
    CASE WHEN c.pd_thru_dt IS NOT NULL AND NOT c.pay_fail
         THEN strftime(TRY_CAST(c.pd_thru_dt AS DATE) + 31, '%Y-%m-%d') END AS payThruDate,
    CAST(NULL AS VARCHAR) AS pendThruDate,
    CASE WHEN e.failed THEN 'C_PAY' END AS ruleError,
    ['P_ID', 'P_GID'] AS policy_trace,
    list_filter([
      CASE WHEN c.mid_nm IS NOT NULL THEN 'M_INITIAL' END,
      CASE WHEN c.relshp_cd IN ('SB', 'SP', 'CH', 'OT') THEN 'M_RELATION' END,
      CASE WHEN c.relshp_cd = 'SP' AND NOT e.failed THEN 'M_MARITAL' END], lambda x: x IS NOT NULL) AS member_trace,
    list_filter([
      CASE WHEN c.covrg_end_dt IS NULL THEN 'C_OPEN_END' END,
      CASE WHEN c.covrg_end_dt IS NOT NULL THEN 'C_COPY_END' END,
      CASE WHEN c.sect_nbr IS NOT NULL THEN 'C_SUBGROUP' END,
      CASE WHEN c.plcy_fam_compnt_cd = 'B' THEN 'C_CODE_DEN' END,
      CASE WHEN c.plcy_fam_compnt_cd = 'A' THEN 'C_CODE_MED' END,
      CASE WHEN c.pd_thru_dt IS NOT NULL AND NOT c.pay_fail THEN 'C_PAY' END], lambda x: x IS NOT NULL) AS coverage_trace
  FROM checked c JOIN policy_errors e USING (sub_id, corp_ent_cd)
)
