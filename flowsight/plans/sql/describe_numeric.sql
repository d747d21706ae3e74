WITH raw AS (
    SELECT dur, sbytes, dbytes, spkts, rate FROM flow_train UNION ALL SELECT dur, sbytes, dbytes, spkts, rate FROM flow_test
), long AS (
    UNPIVOT (SELECT CAST(dur AS DOUBLE) AS dur, CAST(sbytes AS DOUBLE) AS sbytes, CAST(dbytes AS DOUBLE) AS dbytes,
                    CAST(spkts AS DOUBLE) AS spkts, CAST(rate AS DOUBLE) AS rate FROM raw)
    ON dur, sbytes, dbytes, spkts, rate INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, round(avg(value), 3) AS mean, round(stddev_samp(value), 3) AS std,
       round(min(value), 3) AS min, round(quantile_cont(value, 0.25), 3) AS q25, round(quantile_cont(value, 0.5), 3) AS q50,
       round(quantile_cont(value, 0.75), 3) AS q75, round(max(value), 3) AS max
FROM long GROUP BY column_name
