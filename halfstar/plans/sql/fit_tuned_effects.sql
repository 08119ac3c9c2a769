WITH tuning AS ({{tuning_features}})
SELECT term, term_key, lam, n, effect FROM ({{sweep_all_terms}}) WHERE chosen
