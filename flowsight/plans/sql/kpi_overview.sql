SELECT count(*) AS total_flows, sum(label)::BIGINT AS attack_flows,
       round(100.0 * avg(label), 2)::DOUBLE AS attack_rate_pct,
       count(DISTINCT proto) AS protocols, count(DISTINCT service) AS services,
       count(DISTINCT attack_cat) AS attack_types
FROM clean_flows
