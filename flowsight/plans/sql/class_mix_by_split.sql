SELECT attack_cat,
       count(*) FILTER (WHERE split = 'train') AS train_flows,
       count(*) FILTER (WHERE split = 'test') AS test_flows,
       round(100.0 * count(*) FILTER (WHERE split = 'train') / sum(count(*) FILTER (WHERE split = 'train')) OVER (), 2)::DOUBLE AS train_pct,
       round(100.0 * count(*) FILTER (WHERE split = 'test') / sum(count(*) FILTER (WHERE split = 'test')) OVER (), 2)::DOUBLE AS test_pct
FROM clean_flows GROUP BY attack_cat
