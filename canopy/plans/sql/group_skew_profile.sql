SELECT grp_nbr, count(*) AS coverages, count(DISTINCT (sub_id, corp_ent_cd)) AS policies,
  count(*) / (SELECT count(*) FROM member_coverages) AS share
FROM member_coverages GROUP BY grp_nbr
