-- uses: ruled_rows
SELECT grp_nbr, rule_name, count(*) AS firings
FROM (SELECT grp_nbr, unnest(coverage_trace) AS rule_name FROM ruled_rows)
GROUP BY grp_nbr, rule_name
