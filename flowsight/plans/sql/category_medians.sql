SELECT attack_cat, median(dur)::DOUBLE AS median_dur, median(sbytes)::DOUBLE AS median_sbytes,
       median(dbytes)::DOUBLE AS median_dbytes, median(spkts)::DOUBLE AS median_spkts, median(rate)::DOUBLE AS median_rate
FROM clean_flows GROUP BY attack_cat
