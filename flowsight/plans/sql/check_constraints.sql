SELECT *, violations = 0 AS ok FROM (
SELECT 'flow_id_unique' AS constraint_name, (count(*) - count(DISTINCT flow_id))::BIGINT AS violations FROM clean_flows
UNION ALL SELECT 'orig_id_not_null', count(*) FILTER (WHERE orig_id IS NULL) FROM clean_flows
UNION ALL SELECT 'proto_not_null', count(*) FILTER (WHERE proto IS NULL) FROM clean_flows
UNION ALL SELECT 'service_not_null', count(*) FILTER (WHERE service IS NULL) FROM clean_flows
UNION ALL SELECT 'state_not_null', count(*) FILTER (WHERE state IS NULL) FROM clean_flows
UNION ALL SELECT 'split_valid', count(*) FILTER (WHERE split IS NULL OR split NOT IN ('train', 'test')) FROM clean_flows
UNION ALL SELECT 'label_valid', count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) FROM clean_flows
UNION ALL SELECT 'attack_cat_known', count(*) FILTER (WHERE attack_cat NOT IN (SELECT attack_cat FROM attack_types)) FROM clean_flows
UNION ALL SELECT 'severity_range', count(*) FILTER (WHERE severity_weight IS NULL OR severity_weight < 0 OR severity_weight > 1) FROM attack_types
UNION ALL SELECT 'attack_type_unique', count(*) - count(DISTINCT attack_cat) FROM attack_types
)
