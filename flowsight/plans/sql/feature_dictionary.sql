SELECT CAST("no" AS BIGINT) AS "no", lower(trim(name)) AS name, lower(trim("type")) AS "type", description
FROM feature_catalog
