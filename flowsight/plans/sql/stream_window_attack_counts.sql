WITH once AS (
    SELECT split, orig_id, any_value(stime) AS stime, any_value(service) AS service, any_value(label) AS label
    FROM clean_flows GROUP BY split, orig_id
)
SELECT time_bucket(INTERVAL 10 MINUTE, stime) AS window_start, service, count(*) AS flows, sum(label)::BIGINT AS attack_flows
FROM once GROUP BY 1, 2
