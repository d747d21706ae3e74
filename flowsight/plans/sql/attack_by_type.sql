SELECT f.attack_cat, count(*) AS flows,
       count(*) FILTER (WHERE split = 'train') AS train_flows,
       count(*) FILTER (WHERE split = 'test') AS test_flows,
       avg(dur) AS avg_dur, avg(sbytes) AS avg_sbytes, avg(dbytes) AS avg_dbytes, avg(spkts) AS avg_spkts, avg(rate) AS avg_rate,
       any_value(d.severity_weight) AS severity_weight, any_value(d.severity_level) AS severity_level,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS pct_of_all
FROM clean_flows f LEFT JOIN attack_severity_dim d ON f.attack_cat = d.attack_cat
GROUP BY f.attack_cat
