WITH targets AS (
    SELECT * FROM ({{tuning_features}}), unnest([1, 2, 4, 8, 16]) AS shares(variant)
    WHERE subset = 'test'
       OR CAST('0x' || md5(concat_ws('|', 4, user_id, movie_id, ts))[:1] AS INTEGER) < variant
), training AS (SELECT *, {{preset_lambdas}} AS lambdas FROM targets WHERE subset = 'train'),
effects AS ({{chain_effects}})
SELECT variant AS sixteenths, count(*) FILTER (subset = 'train') AS n_train,
       count(*) FILTER (subset = 'test' AND unseen > 0) AS n_unseen,
       sqrt(avg((rating - clamped) ** 2) FILTER (subset = 'train')) AS train_rmse,
       sqrt(avg((rating - clamped) ** 2) FILTER (subset = 'test')) AS test_rmse
FROM ({{with_effects}})
GROUP BY variant
