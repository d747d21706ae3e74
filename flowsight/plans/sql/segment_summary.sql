SELECT proto, service, state, count(*) AS flows, sum(label)::BIGINT AS attack_flows, avg(label) AS attack_rate,
       count(DISTINCT CASE WHEN label = 1 THEN attack_cat END) AS distinct_attack_types,
       avg(sbytes) AS avg_sbytes, avg(rate) AS avg_rate
FROM clean_flows GROUP BY proto, service, state
