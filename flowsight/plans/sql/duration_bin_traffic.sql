WITH b AS (
    SELECT CASE WHEN dur <= 0 THEN 0 WHEN dur <= 0.001 THEN 1 WHEN dur <= 0.01 THEN 2 WHEN dur <= 0.1 THEN 3
                WHEN dur <= 1 THEN 4 WHEN dur <= 10 THEN 5 ELSE 6 END AS bin_order, label
    FROM clean_flows
), agg AS (
    SELECT bin_order, count(*) FILTER (WHERE label = 0) AS normal_flows, count(*) FILTER (WHERE label = 1) AS attack_flows
    FROM b GROUP BY bin_order
)
SELECT ['<=0', '0-1ms', '1-10ms', '10-100ms', '0.1-1s', '1-10s', '>10s'][g.bin_order + 1] AS dur_bin,
       g.bin_order::INTEGER AS bin_order, coalesce(a.normal_flows, 0) AS normal_flows, coalesce(a.attack_flows, 0) AS attack_flows
FROM (SELECT range AS bin_order FROM range(7)) g LEFT JOIN agg a ON a.bin_order = g.bin_order
