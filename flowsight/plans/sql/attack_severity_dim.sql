-- Attack-type dimension with the severity level derived from the weight.
SELECT attack_cat, CAST(severity_weight AS DOUBLE) AS severity_weight,
       CASE WHEN severity_weight = 0 THEN 'None'
            WHEN severity_weight >= 0.9 THEN 'Critical'
            WHEN severity_weight >= 0.7 THEN 'High'
            WHEN severity_weight >= 0.5 THEN 'Medium'
            WHEN severity_weight IS NOT NULL THEN 'Low' END AS severity_level,
       description
FROM attack_types
