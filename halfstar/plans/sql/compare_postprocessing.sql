SELECT variant, count(*) AS n,
       count(*) FILTER (guess > 5) AS n_above, count(*) FILTER (guess < 0.5) AS n_below,
       sqrt(avg((rating - guess) ** 2)) AS rmse, avg(abs(rating - guess)) AS mae
FROM (
    SELECT rating, unnest(['raw', 'clamped', 'rounded']) AS variant,
           unnest([raw, clamped, round_even(clamped * 2, 0) / 2]) AS guess
    FROM ({{predicted_holdout}})
)
GROUP BY variant
