WITH bare AS ({{merge_rating_feed}}),
training AS (SELECT *, 0 AS variant, {{preset_lambdas}} AS lambdas FROM ({{with_features}})),
refitted AS ({{chain_effects}})
SELECT coalesce(o.term, r.term) AS term, coalesce(o.term_key, r.term_key) AS term_key,
       coalesce(o.n, 0) AS old_n, coalesce(r.n, 0) AS new_n,
       o.effect AS old_effect, r.effect AS new_effect
FROM ({{fit_final_model}}) o
FULL JOIN refitted r ON o.term = r.term AND o.term_key IS NOT DISTINCT FROM r.term_key
