SELECT DISTINCT * EXCLUDE (id), id
FROM (
    SELECT *, 'train' AS split FROM flow_train
    UNION ALL
    SELECT *, 'test' AS split FROM flow_test
)
