-- The neighbours of each movie, from the residuals in `pairs`.
WITH compared AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS n_common,
           sum(x.residual * y.residual) / sqrt(sum(x.residual ** 2) * sum(y.residual ** 2))
               * n_common / (n_common + 100) AS similarity
    FROM pairs x JOIN pairs y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    GROUP BY x.movie_id, y.movie_id
    HAVING n_common >= 5 AND sum(x.residual ** 2) > 1e-12 AND sum(y.residual ** 2) > 1e-12
)
SELECT movie_id,
       CAST(row_number() OVER (
           PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
       ) AS INTEGER) AS position,
       neighbour_id, n_common, similarity
FROM compared
WHERE similarity > 1e-9
QUALIFY position <= 20
