WITH training AS (
    SELECT *, 0 AS variant, [0, 0, 0, 0, 0] AS lambdas
    FROM ({{tuning_features}}) WHERE subset = 'train'
)
SELECT term, term_key, n, if(abs(effect) <= 1e-9, 0, effect) AS effect
FROM ({{chain_effects}})
WHERE term <> 'mu'
