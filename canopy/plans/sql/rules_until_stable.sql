-- uses: ruled_rows
SELECT sub_id, corp_ent_cd, mbr_nbr, pd_thru_dt, payThruDate,
  CASE WHEN NOT failed AND payThruDate IS NOT NULL
       THEN strftime(TRY_CAST(payThruDate AS DATE) + 30, '%Y-%m-%d') END AS pendThruDate,
  ruleError,
  CAST(1 + CASE WHEN NOT failed AND bool_or(payThruDate IS NOT NULL) OVER (PARTITION BY sub_id, corp_ent_cd)
                THEN 1 ELSE 0 END AS INTEGER) AS firing_passes
FROM ruled_rows
