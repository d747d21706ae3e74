SELECT f.attack_cat, d.severity_level, d.severity_weight, count(*) AS flows,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS pct_of_attacks,
       round(count(*) * d.severity_weight, 1)::DOUBLE AS weighted_impact
FROM clean_flows f JOIN attack_severity_dim d ON f.attack_cat = d.attack_cat
WHERE f.label = 1
GROUP BY f.attack_cat, d.severity_level, d.severity_weight
