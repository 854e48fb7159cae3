SELECT sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr,
  list({'grp_nbr': grp_nbr, 'plcy_fam_compnt_cd': plcy_fam_compnt_cd, 'covrg_eff_dt': covrg_eff_dt,
        'covrg_end_dt': covrg_end_dt, 'pd_thru_dt': pd_thru_dt, 'sect_nbr': sect_nbr}
       ORDER BY grp_nbr NULLS FIRST, plcy_fam_compnt_cd NULLS FIRST, covrg_eff_dt NULLS FIRST,
                covrg_end_dt NULLS FIRST, pd_thru_dt NULLS FIRST, sect_nbr NULLS FIRST) AS coverages
FROM member_coverages
GROUP BY sub_id, corp_ent_cd, mbr_nbr, lst_nm, fst_nm, mid_nm, dob, relshp_cd, gndr_cd, postl_addr_ln_1_nm, postl_addr_ln_2_nm, cty_nm, st_cd, zip_cd, hom_phn_nbr
