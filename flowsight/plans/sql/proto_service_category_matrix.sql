SELECT 'proto_service' AS dimension, proto AS value_a, service AS value_b, attack_cat, count(*) AS flows
FROM clean_flows GROUP BY proto, service, attack_cat
UNION ALL
SELECT 'state', state, '', attack_cat, count(*) FROM clean_flows GROUP BY state, attack_cat
