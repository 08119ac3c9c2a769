WITH bare AS ({{split_holdout}})
SELECT * FROM ({{with_features}})
