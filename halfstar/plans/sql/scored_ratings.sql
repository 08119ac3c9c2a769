-- Every valid rating, development and hold-out alike, with the final model's effects.
WITH targets AS (SELECT *, 0 AS variant FROM ({{holdout_features}})),
training AS (SELECT *, {{preset_lambdas}} AS lambdas FROM targets WHERE subset = 'dev'),
effects AS ({{chain_effects}})
SELECT *, if(unseen = 0, clamped, NULL) AS prediction FROM ({{with_effects}})
