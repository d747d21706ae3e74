WITH b AS (
    SELECT CASE WHEN dur <= 0 THEN 0 WHEN dur <= 0.001 THEN 1 WHEN dur <= 0.01 THEN 2 WHEN dur <= 0.1 THEN 3
                WHEN dur <= 1 THEN 4 WHEN dur <= 10 THEN 5 ELSE 6 END AS bin_order, attack_cat, label
    FROM clean_flows
)
SELECT ['<=0', '0-1ms', '1-10ms', '10-100ms', '0.1-1s', '1-10s', '>10s'][bin_order + 1] AS dur_bin,
       bin_order::INTEGER AS bin_order, attack_cat, count(*) AS flows,
       round(100.0 * sum(sum(label)) OVER (PARTITION BY bin_order) / sum(count(*)) OVER (PARTITION BY bin_order), 2)::DOUBLE AS bin_attack_rate_pct
FROM b GROUP BY bin_order, attack_cat
