WITH checked AS (
  SELECT *,
    list_filter([
      CASE WHEN plcy_fam_compnt_cd IS NULL THEN 'family_code_null' END,
      CASE WHEN mbr_nbr IS NULL THEN 'member_number_null' END,
      CASE WHEN dob IS NOT NULL AND NOT coalesce(regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL, false) THEN 'birth_date_invalid' END,
      CASE WHEN covrg_eff_dt IS NOT NULL AND NOT coalesce(regexp_full_match(covrg_eff_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(covrg_eff_dt, '%Y-%m-%d') IS NOT NULL, false) THEN 'effective_date_invalid' END,
      CASE WHEN covrg_end_dt IS NOT NULL AND NOT coalesce(regexp_full_match(covrg_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(covrg_end_dt, '%Y-%m-%d') IS NOT NULL, false) THEN 'end_date_invalid' END,
      CASE WHEN pd_thru_dt IS NOT NULL AND NOT coalesce(regexp_full_match(pd_thru_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(pd_thru_dt, '%Y-%m-%d') IS NOT NULL, false) THEN 'paid_date_invalid' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM member_coverages
)
SELECT *, len(reasons) = 0 AS valid FROM checked
