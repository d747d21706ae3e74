SELECT attack_cat, count(*) AS scan_like_flows,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS pct_of_scan_like,
       round(avg(ct_dst_src_ltm), 1)::DOUBLE AS avg_pair_conns,
       round(avg(spkts), 1)::DOUBLE AS avg_spkts
FROM clean_flows
WHERE ct_dst_src_ltm >= 10 AND ct_src_dport_ltm <= 2 AND dbytes = 0
GROUP BY attack_cat
