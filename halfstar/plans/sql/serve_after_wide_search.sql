WITH first_split AS (
    WITH population AS (SELECT *, 11 AS seed, 5 AS parts FROM ({{valid_ratings}})),
    bare AS ({{stratified_sample}})
    SELECT *, 0 AS variant, held AND NOT cold_user AND NOT cold_movie AS is_holdout
    FROM ({{with_features}})
), tuning AS (
    WITH population AS (
        SELECT user_id, movie_id, rating, ts, 12 AS seed, 4 AS parts
        FROM first_split WHERE NOT is_holdout
    ), bare AS (FROM ({{stratified_sample}}) WHERE NOT cold_user AND NOT cold_movie)
    SELECT *, if(held, 'test', 'train') AS subset FROM ({{with_features}})
), grids AS (
    SELECT term, unnest(range(1, n + 1)) AS position, (position - 1) * step::DOUBLE AS lam
    FROM (VALUES ('movie', 41, 0.25), ('user', 41, 0.25), ('age', 1, 0), ('genres', 41, 5),
                 ('dow', 1, 0)) AS spans(term, n, step)
), winners AS (
    SELECT min(lam) FILTER (term = 'movie') AS lam_movie, min(lam) FILTER (term = 'user') AS lam_user,
           min(lam) FILTER (term = 'genres') AS lam_genres
    FROM ({{sweep_grids}}) WHERE chosen
), training AS (
    SELECT first_split.*, [lam_movie, lam_user, 0, lam_genres, 0] AS lambdas
    FROM first_split, winners WHERE NOT is_holdout
), effects AS ({{chain_effects}}),
tested AS (
    WITH targets AS (FROM first_split WHERE is_holdout)
    SELECT sqrt(avg((rating - clamped) ** 2)) AS holdout_rmse FROM ({{with_effects}})
), asked AS (SELECT DISTINCT request_id, user_id, movie_id, ts FROM score_requests),
answers AS (
    WITH bare AS MATERIALIZED (FROM asked WHERE movie_id IS NOT NULL AND ts BETWEEN 0 AND 4102444799),
    targets AS (SELECT *, 0 AS variant FROM ({{with_features}}))
    SELECT request_id, clamped AS prediction, unseen AS n_unseen FROM ({{with_effects}})
)
SELECT request_id, prediction, n_unseen, winners.*, holdout_rmse
FROM asked LEFT JOIN answers USING (request_id), winners, tested
