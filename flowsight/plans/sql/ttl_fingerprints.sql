SELECT sttl, dttl, count(*) AS flows, sum(label)::BIGINT AS attack_flows,
       round(100.0 * avg(label), 2)::DOUBLE AS attack_rate_pct
FROM clean_flows GROUP BY sttl, dttl HAVING count(*) >= 200
ORDER BY flows DESC, sttl, dttl LIMIT 15
