WITH bare AS ({{split_tuning}})
SELECT * FROM ({{with_features}})
