WITH dated AS (
    SELECT *, CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS rating_year FROM ({{rating_features}})
), training AS (
    SELECT * EXCLUDE (title), {{preset_lambdas}} AS lambdas
    FROM dated JOIN (SELECT DISTINCT rating_year AS variant FROM dated) ON rating_year < variant
), targets AS (SELECT *, rating_year AS variant FROM dated),
effects AS ({{chain_effects}})
SELECT rating_year, n_train, count(*) AS n_test,
       count(*) - count(b_user) AS n_new_user, count(*) - count(b_movie) AS n_new_movie,
       sqrt(avg((rating - clamped) ** 2)) AS rmse, sqrt(avg((rating - mu) ** 2)) AS mean_only_rmse
FROM ({{with_effects}})
JOIN (SELECT variant, n AS n_train FROM effects WHERE term = 'mu') USING (variant)
GROUP BY rating_year, n_train
