-- The final model's effects, fitted on all rows of `described`.
WITH training AS (SELECT *, 0 AS variant, {{preset_lambdas}} AS lambdas FROM described)
SELECT term, term_key, n, effect FROM ({{chain_effects}})
