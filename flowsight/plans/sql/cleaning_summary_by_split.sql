SELECT split, count(*) AS rows,
       sum(flag_label_mismatch)::BIGINT AS flag_label_mismatch, sum(flag_negative)::BIGINT AS flag_negative,
       sum(flag_invalid_ftp_login)::BIGINT AS flag_invalid_ftp_login, sum(flag_zero_duration)::BIGINT AS flag_zero_duration,
       sum(is_duplicate)::BIGINT AS is_duplicate, sum(in_both_splits)::BIGINT AS in_both_splits
FROM clean_flows GROUP BY split
