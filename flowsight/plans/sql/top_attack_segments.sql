SELECT proto, service, state, count(*) AS flows, sum(label)::BIGINT AS attack_flows,
       round(100.0 * avg(label), 2)::DOUBLE AS attack_rate_pct,
       count(DISTINCT CASE WHEN label = 1 THEN attack_cat END) AS distinct_attack_types
FROM clean_flows GROUP BY proto, service, state HAVING count(*) >= 50
ORDER BY attack_flows DESC, proto, service, state LIMIT 25
