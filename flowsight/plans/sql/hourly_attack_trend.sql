WITH h AS (
    SELECT to_timestamp(floor(epoch_us(stime) / 3600000000) * 3600) AS hour, count(*) AS flows, sum(label)::BIGINT AS attack_flows
    FROM clean_flows GROUP BY 1
)
SELECT hour, flows, attack_flows, attack_flows * 1.0 / flows AS attack_rate,
       attack_flows * 1.0 / flows - lag(attack_flows * 1.0 / flows) OVER (ORDER BY hour) AS change,
       attack_flows = max(attack_flows) OVER () AS is_peak
FROM h
