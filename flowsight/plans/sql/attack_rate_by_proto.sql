SELECT proto, count(*) AS flows, sum(label)::BIGINT AS attack_flows,
       round(100.0 * avg(label), 2)::DOUBLE AS attack_rate_pct
FROM clean_flows GROUP BY proto HAVING count(*) >= 100
ORDER BY flows DESC, proto LIMIT 20
