SELECT term, list_position(['movie', 'user', 'age', 'genres', 'dow'], term) AS term_order,
       min(lam) FILTER (chosen) AS lam, min(rmse) FILTER (chosen) AS rmse,
       max(rmse) AS worst_rmse,
       min(position) FILTER (chosen) IN (1, max(position)) AS at_grid_edge
FROM ({{lambda_curves}})
GROUP BY term
