SELECT CASE WHEN label = 1 THEN 'Attack' ELSE 'Normal' END AS traffic,
       count(*) AS flows,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS pct
FROM clean_flows GROUP BY 1
