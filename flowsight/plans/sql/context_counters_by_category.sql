SELECT attack_cat, count(*) AS flows,
       round(avg(ct_src_ltm), 2)::DOUBLE AS avg_src_conns,
       round(avg(ct_dst_ltm), 2)::DOUBLE AS avg_dst_conns,
       round(avg(ct_dst_src_ltm), 2)::DOUBLE AS avg_pair_conns,
       round(avg(ct_src_dport_ltm), 2)::DOUBLE AS avg_src_same_dport,
       round(avg(ct_srv_dst), 2)::DOUBLE AS avg_srv_dst_conns
FROM clean_flows GROUP BY attack_cat
