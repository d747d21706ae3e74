WITH top AS (
    SELECT proto FROM clean_flows GROUP BY proto ORDER BY count(*) DESC, proto LIMIT 8
), g AS (
    SELECT CASE WHEN proto IN (SELECT proto FROM top) THEN proto ELSE 'other' END AS proto_grp, service, attack_cat FROM clean_flows
), long AS (
    SELECT 'proto_grp' AS dimension, proto_grp AS value, attack_cat FROM g
    UNION ALL SELECT 'service', service, attack_cat FROM g
), cells AS (
    SELECT dimension, value, attack_cat, count(*) AS n FROM long GROUP BY ALL
), tot AS (
    SELECT dimension, value, sum(n) AS tot FROM cells GROUP BY ALL
), cats AS (SELECT DISTINCT attack_cat FROM cells)
SELECT t.dimension, t.value, c.attack_cat, 100.0 * coalesce(x.n, 0) / t.tot AS pct
FROM tot t CROSS JOIN cats c
LEFT JOIN cells x ON x.dimension = t.dimension AND x.value = t.value AND x.attack_cat = c.attack_cat
