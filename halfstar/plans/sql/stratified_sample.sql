-- Holds one in `parts` rows of each stratum of `population`, which also carries the `seed`.
WITH quartiles AS (
    SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75]) AS q FROM population
), stratified AS (
    SELECT population.*,
           CAST(rating > q[2] AND q[2] > q[1] AS INTEGER)
               + CAST(rating > q[3] AND q[3] > q[2] AS INTEGER)
               + CAST(rating > q[4] AND q[4] > q[3] AS INTEGER) AS stratum,
           md5(concat_ws('|', seed, user_id, movie_id, ts)) AS draw
    FROM population, quartiles
), drawn AS (
    SELECT user_id, movie_id, rating, ts, stratum,
           (row_number() OVER (PARTITION BY stratum ORDER BY draw, rating) - 1) * parts
               < count(*) OVER (PARTITION BY stratum) AS held
    FROM stratified
)
SELECT *,
       bool_and(held) OVER (PARTITION BY user_id) AS cold_user,
       bool_and(held) OVER (PARTITION BY movie_id) AS cold_movie
FROM drawn
