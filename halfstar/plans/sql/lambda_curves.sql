WITH tuning AS ({{tuning_features}})
SELECT DISTINCT term, CAST(position AS INTEGER) AS position, lam, rmse, chosen
FROM ({{sweep_all_terms}})
