WITH partial_sums AS (
    SELECT step, rating, if(list_count(b[:step]) = step, list_sum([mu] || b[:step]), NULL) AS guess
    FROM ({{scored_ratings}}), range(6) AS steps(step)
    WHERE subset = 'holdout'
)
SELECT CAST(step AS INTEGER) AS step,
       ['mu', 'movie', 'user', 'age', 'genres', 'dow'][step + 1] AS term,
       count(*) AS n, count(*) - count(guess) AS n_missing,
       sqrt(avg((rating - guess) ** 2)) AS rmse_scored
FROM partial_sums
GROUP BY partial_sums.step
