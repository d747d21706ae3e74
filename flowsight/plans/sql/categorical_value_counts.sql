WITH raw AS (
    SELECT proto, service, state, label FROM flow_train UNION ALL SELECT proto, service, state, label FROM flow_test
), long AS (
    SELECT 'proto' AS column_name, proto AS value, label FROM raw
    UNION ALL SELECT 'service', service, label FROM raw
    UNION ALL SELECT 'state', state, label FROM raw
)
SELECT column_name, value, CASE WHEN label = 1 THEN 'Attack' ELSE 'Normal' END AS traffic, count(*) AS flows
FROM long GROUP BY ALL
