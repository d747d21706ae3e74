-- Clean flows over the views flow_train and flow_test (DuckDB): the same rules as the
-- Spark cleaning pass, written independently as SQL.  flow_id follows file order,
-- training file first.
WITH raw AS (
    SELECT *, 'train' AS split, row_number() OVER () AS _pos FROM flow_train
    UNION ALL
    SELECT *, 'test' AS split, (SELECT count(*) FROM flow_train) + row_number() OVER () AS _pos FROM flow_test
),
filled AS (
    SELECT *, coalesce(nullif(trim(attack_cat), ''), 'Normal') AS _cat_filled FROM raw
),
std AS (
    SELECT
        CAST(_pos AS BIGINT) AS flow_id,
        id AS orig_id,
        split,
        dur,
        lower(trim(proto)) AS proto,
        CASE WHEN lower(trim(service)) = '-' THEN 'none' ELSE lower(trim(service)) END AS service,
        upper(trim(state)) AS state,
        spkts,
        dpkts,
        sbytes,
        dbytes,
        rate,
        sttl,
        dttl,
        sload,
        dload,
        sloss,
        dloss,
        sinpkt,
        dinpkt,
        sjit,
        djit,
        swin,
        stcpb,
        dtcpb,
        dwin,
        tcprtt,
        synack,
        ackdat,
        smean,
        dmean,
        trans_depth,
        response_body_len,
        ct_srv_src,
        ct_state_ttl,
        ct_dst_ltm,
        ct_src_dport_ltm,
        ct_dst_sport_ltm,
        ct_dst_src_ltm,
        CAST(CASE WHEN is_ftp_login > 1 THEN 1 ELSE is_ftp_login END AS INTEGER) AS is_ftp_login,
        ct_ftp_cmd,
        ct_flw_http_mthd,
        ct_src_ltm,
        ct_srv_dst,
        is_sm_ips_ports,
        CASE lower(_cat_filled)
          WHEN 'backdoors' THEN 'Backdoor'
          WHEN 'backdoor' THEN 'Backdoor'
          WHEN 'shellcode' THEN 'Shellcode'
          WHEN 'worms' THEN 'Worms'
          WHEN 'fuzzers' THEN 'Fuzzers'
          WHEN 'exploits' THEN 'Exploits'
          WHEN 'generic' THEN 'Generic'
          WHEN 'dos' THEN 'DoS'
          WHEN 'reconnaissance' THEN 'Reconnaissance'
          WHEN 'analysis' THEN 'Analysis'
          WHEN 'normal' THEN 'Normal'
          ELSE _cat_filled END AS attack_cat,
        label,
        srcip,
        sport,
        dstip,
        dsport,
        stime,
        ltime,
        CAST(CASE WHEN coalesce(dur < 0, false) OR coalesce(spkts < 0, false) OR coalesce(dpkts < 0, false) OR coalesce(sbytes < 0, false) OR coalesce(dbytes < 0, false) OR coalesce(rate < 0, false) OR coalesce(sttl < 0, false) OR coalesce(dttl < 0, false) OR coalesce(sload < 0, false) OR coalesce(dload < 0, false) OR coalesce(sloss < 0, false) OR coalesce(dloss < 0, false) OR coalesce(sinpkt < 0, false) OR coalesce(dinpkt < 0, false) OR coalesce(sjit < 0, false) OR coalesce(djit < 0, false) OR coalesce(swin < 0, false) OR coalesce(stcpb < 0, false) OR coalesce(dtcpb < 0, false) OR coalesce(dwin < 0, false) OR coalesce(tcprtt < 0, false) OR coalesce(synack < 0, false) OR coalesce(ackdat < 0, false) OR coalesce(smean < 0, false) OR coalesce(dmean < 0, false) OR coalesce(trans_depth < 0, false) OR coalesce(response_body_len < 0, false) OR coalesce(ct_srv_src < 0, false) OR coalesce(ct_state_ttl < 0, false) OR coalesce(ct_dst_ltm < 0, false) OR coalesce(ct_src_dport_ltm < 0, false) OR coalesce(ct_dst_sport_ltm < 0, false) OR coalesce(ct_dst_src_ltm < 0, false) OR coalesce(is_ftp_login < 0, false) OR coalesce(ct_ftp_cmd < 0, false) OR coalesce(ct_flw_http_mthd < 0, false) OR coalesce(ct_src_ltm < 0, false) OR coalesce(ct_srv_dst < 0, false) OR coalesce(is_sm_ips_ports < 0, false) OR coalesce(sport < 0, false) OR coalesce(dsport < 0, false) THEN 1 ELSE 0 END AS INTEGER) AS flag_negative,
        CAST(coalesce(is_ftp_login > 1, false) AS INTEGER) AS flag_invalid_ftp_login,
        CAST(coalesce(dur <= 0, false) AS INTEGER) AS flag_zero_duration
    FROM filled
),
flagged AS (
    SELECT *,
        CAST((label = 0) <> (attack_cat = 'Normal') AS INTEGER) AS flag_label_mismatch,
        CAST(row_number() OVER (PARTITION BY dur, proto, service, state, spkts, dpkts, sbytes, dbytes, rate, sttl, dttl, sload, dload, sloss, dloss, sinpkt, dinpkt, sjit, djit, swin, stcpb, dtcpb, dwin, tcprtt, synack, ackdat, smean, dmean, trans_depth, response_body_len, ct_srv_src, ct_state_ttl, ct_dst_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, is_ftp_login, ct_ftp_cmd, ct_flw_http_mthd, ct_src_ltm, ct_srv_dst, is_sm_ips_ports, attack_cat, label, srcip, sport, dstip, dsport, stime, ltime, split ORDER BY flow_id) > 1 AS INTEGER) AS is_duplicate
    FROM std
),
train_keys AS (
    SELECT DISTINCT dur, proto, service, state, spkts, dpkts, sbytes, dbytes, rate, sttl, dttl, sload, dload, sloss, dloss, sinpkt, dinpkt, sjit, djit, swin, stcpb, dtcpb, dwin, tcprtt, synack, ackdat, smean, dmean, trans_depth, response_body_len, ct_srv_src, ct_state_ttl, ct_dst_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, is_ftp_login, ct_ftp_cmd, ct_flw_http_mthd, ct_src_ltm, ct_srv_dst, is_sm_ips_ports, attack_cat, label, srcip, sport, dstip, dsport, stime, ltime FROM std WHERE split = 'train'
),
seen AS (
    SELECT s.flow_id FROM std s JOIN train_keys t
      ON t.dur IS NOT DISTINCT FROM s.dur
      AND t.proto IS NOT DISTINCT FROM s.proto
      AND t.service IS NOT DISTINCT FROM s.service
      AND t.state IS NOT DISTINCT FROM s.state
      AND t.spkts IS NOT DISTINCT FROM s.spkts
      AND t.dpkts IS NOT DISTINCT FROM s.dpkts
      AND t.sbytes IS NOT DISTINCT FROM s.sbytes
      AND t.dbytes IS NOT DISTINCT FROM s.dbytes
      AND t.rate IS NOT DISTINCT FROM s.rate
      AND t.sttl IS NOT DISTINCT FROM s.sttl
      AND t.dttl IS NOT DISTINCT FROM s.dttl
      AND t.sload IS NOT DISTINCT FROM s.sload
      AND t.dload IS NOT DISTINCT FROM s.dload
      AND t.sloss IS NOT DISTINCT FROM s.sloss
      AND t.dloss IS NOT DISTINCT FROM s.dloss
      AND t.sinpkt IS NOT DISTINCT FROM s.sinpkt
      AND t.dinpkt IS NOT DISTINCT FROM s.dinpkt
      AND t.sjit IS NOT DISTINCT FROM s.sjit
      AND t.djit IS NOT DISTINCT FROM s.djit
      AND t.swin IS NOT DISTINCT FROM s.swin
      AND t.stcpb IS NOT DISTINCT FROM s.stcpb
      AND t.dtcpb IS NOT DISTINCT FROM s.dtcpb
      AND t.dwin IS NOT DISTINCT FROM s.dwin
      AND t.tcprtt IS NOT DISTINCT FROM s.tcprtt
      AND t.synack IS NOT DISTINCT FROM s.synack
      AND t.ackdat IS NOT DISTINCT FROM s.ackdat
      AND t.smean IS NOT DISTINCT FROM s.smean
      AND t.dmean IS NOT DISTINCT FROM s.dmean
      AND t.trans_depth IS NOT DISTINCT FROM s.trans_depth
      AND t.response_body_len IS NOT DISTINCT FROM s.response_body_len
      AND t.ct_srv_src IS NOT DISTINCT FROM s.ct_srv_src
      AND t.ct_state_ttl IS NOT DISTINCT FROM s.ct_state_ttl
      AND t.ct_dst_ltm IS NOT DISTINCT FROM s.ct_dst_ltm
      AND t.ct_src_dport_ltm IS NOT DISTINCT FROM s.ct_src_dport_ltm
      AND t.ct_dst_sport_ltm IS NOT DISTINCT FROM s.ct_dst_sport_ltm
      AND t.ct_dst_src_ltm IS NOT DISTINCT FROM s.ct_dst_src_ltm
      AND t.is_ftp_login IS NOT DISTINCT FROM s.is_ftp_login
      AND t.ct_ftp_cmd IS NOT DISTINCT FROM s.ct_ftp_cmd
      AND t.ct_flw_http_mthd IS NOT DISTINCT FROM s.ct_flw_http_mthd
      AND t.ct_src_ltm IS NOT DISTINCT FROM s.ct_src_ltm
      AND t.ct_srv_dst IS NOT DISTINCT FROM s.ct_srv_dst
      AND t.is_sm_ips_ports IS NOT DISTINCT FROM s.is_sm_ips_ports
      AND t.attack_cat IS NOT DISTINCT FROM s.attack_cat
      AND t.label IS NOT DISTINCT FROM s.label
      AND t.srcip IS NOT DISTINCT FROM s.srcip
      AND t.sport IS NOT DISTINCT FROM s.sport
      AND t.dstip IS NOT DISTINCT FROM s.dstip
      AND t.dsport IS NOT DISTINCT FROM s.dsport
      AND t.stime IS NOT DISTINCT FROM s.stime
      AND t.ltime IS NOT DISTINCT FROM s.ltime
    WHERE s.split = 'test'
)
SELECT
    f.*,
    CAST(CASE WHEN f.flow_id IN (SELECT flow_id FROM seen) THEN 1 ELSE 0 END AS INTEGER) AS in_both_splits,
    label AS is_attack,
    sbytes + dbytes AS total_bytes,
    spkts + dpkts AS total_pkts,
    (sbytes + dbytes) / greatest(dur, 1e-6) AS bytes_per_sec,
    (spkts + dpkts) / greatest(dur, 1e-6) AS pkts_per_sec,
    sbytes / (dbytes + 1) AS byte_ratio,
    sbytes / greatest(sbytes + dbytes, 1) AS src_byte_share,
    (sbytes + dbytes) / greatest(spkts + dpkts, 1) AS bytes_per_pkt
FROM flagged f
