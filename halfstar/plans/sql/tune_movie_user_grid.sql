WITH centred AS (
    SELECT *, subset = 'train' AS trains,
           rating - avg(rating) FILTER (subset = 'train') OVER () AS excess
    FROM ({{split_tuning}})
), after_movie AS (
    SELECT user_id, trains, i,
           excess - sum(excess) FILTER (trains) OVER w
               / (count(*) FILTER (trains) OVER w + (10 + i) / 10) AS residual
    FROM centred, range(21) AS places(i)
    WINDOW w AS (PARTITION BY i, movie_id)
), users AS (
    SELECT i, user_id, count(*) AS n, sum(residual) AS total
    FROM after_movie WHERE trains GROUP BY i, user_id
)
SELECT CAST(i + 1 AS INTEGER) AS movie_position, CAST(j + 1 AS INTEGER) AS user_position,
       (10 + i) / 10 AS lam_movie, (40 + j) / 10 AS lam_user,
       sqrt(avg((residual - total / (n + (40 + j) / 10)) ** 2)) AS rmse
FROM after_movie JOIN users USING (i, user_id), range(21) AS places(j)
WHERE NOT trains
GROUP BY i, j
