SELECT srcip, count(*) AS flows, sum(label)::BIGINT AS attack_flows, count(DISTINCT dstip) AS distinct_peers,
       count(DISTINCT CASE WHEN label = 1 THEN attack_cat END) AS distinct_attack_types,
       min(stime) AS first_seen, max(ltime) AS last_seen
FROM clean_flows GROUP BY srcip
