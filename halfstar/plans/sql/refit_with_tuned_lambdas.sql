WITH variants AS (
    SELECT 'preset' AS variant, {{preset_lambdas}} AS lambdas
    UNION ALL
    SELECT 'tuned', list(if(term IN ('age', 'dow'), 0, lam) ORDER BY term_order)
    FROM ({{choose_lambdas}})
), tried AS (SELECT * FROM ({{holdout_features}}), variants),
training AS (FROM tried WHERE subset = 'dev'),
targets AS (FROM tried WHERE subset = 'holdout'),
effects AS ({{chain_effects}})
SELECT variant AS setting, lambdas[1] AS lam_movie, lambdas[2] AS lam_user,
       lambdas[4] AS lam_genres, count(*) AS n, count(*) FILTER (unseen > 0) AS n_missing,
       sqrt(avg((rating - clamped) ** 2) FILTER (unseen = 0)) AS rmse_scored
FROM ({{with_effects}})
GROUP BY variant, lambdas
