SELECT step,
       CAST(row_number() OVER (ORDER BY round(rmse, 10) DESC NULLS LAST, step) AS INTEGER)
           AS position,
       method, rmse, rmse / nullif(first(rmse) OVER (ORDER BY step), 0) AS relative_rmse
FROM ({{compare_models}})
