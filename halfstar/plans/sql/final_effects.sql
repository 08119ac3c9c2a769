WITH training AS (
    SELECT *, 0 AS variant, {{preset_lambdas}} AS lambdas
    FROM ({{holdout_features}}) WHERE subset = 'dev'
)
SELECT * FROM ({{chain_effects}})
