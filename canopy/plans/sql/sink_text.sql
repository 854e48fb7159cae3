-- uses: ruled_rows
SELECT '[' || concat_ws(',', coalesce(grp_nbr, 'null'), coalesce(memberGID, 'null'), coalesce(memberID || '   ', 'null'),
  coalesce(coverageCode, 'null'), coalesce(mbr_nbr || ' ', 'null'), coalesce(lst_nm, 'null'), coalesce(fst_nm, 'null'),
  coalesce(middleInitial, 'null'), coalesce(dob, 'null'), coalesce(maritalStatus, 'null'), 'null',
  coalesce(relationshipCodeTarget, 'null'), coalesce(gndr_cd, 'null'), coalesce(covrg_eff_dt, 'null'),
  coalesce(coverageEndDateTarget, 'null'), coalesce(pd_thru_dt, 'null'), coalesce(postl_addr_ln_1_nm, 'null'),
  coalesce(postl_addr_ln_2_nm, 'null'), coalesce(cty_nm, 'null'), coalesce(st_cd, 'null'), coalesce(zip_cd, 'null'),
  coalesce(hom_phn_nbr, 'null'), 'null', coalesce(subGroup, 'null'), 'null', coalesce(grpState, 'null'),
  coalesce(payThruDate, 'null'), coalesce(pendThruDate, 'null')) || ']' AS value
FROM ruled_rows
