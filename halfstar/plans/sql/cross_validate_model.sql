WITH folded AS (
    SELECT *, CAST(
               CAST('0x' || md5(concat_ws('|', 3, user_id, movie_id, ts))[:8] AS BIGINT) % 5
           AS INTEGER) AS fold
    FROM ({{holdout_features}}) WHERE subset = 'dev'
), training AS (
    SELECT *, {{preset_lambdas}} AS lambdas
    FROM folded, range(5) AS folds(variant) WHERE fold <> variant
), targets AS (SELECT *, fold AS variant FROM folded),
effects AS ({{chain_effects}})
SELECT fold, (SELECT count(*) FROM folded) - count(*) AS n_train, count(*) AS n_test,
       count(*) FILTER (unseen > 0) AS n_unseen, sqrt(avg((rating - clamped) ** 2)) AS rmse
FROM ({{with_effects}})
GROUP BY fold
