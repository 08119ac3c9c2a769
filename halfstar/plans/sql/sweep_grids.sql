-- Sweeps the five terms in turn on the rows in `tuning` over their `grids`, each after the
-- winners before it.
WITH after_mean AS (
    SELECT *, rating - avg(rating) FILTER (subset = 'train') OVER () AS residual FROM tuning
), movie_sweep AS (
    WITH keyed AS (SELECT subset, residual, movie_id::TEXT AS term_key FROM after_mean),
    grid AS (SELECT position, lam FROM grids WHERE term = 'movie')
    SELECT 'movie' AS term, * FROM ({{sweep_term}})
), after_movie AS (
    SELECT r.* REPLACE (residual - coalesce(effect, 0) AS residual)
    FROM after_mean r LEFT JOIN (FROM movie_sweep WHERE chosen) ON term_key = movie_id::TEXT
), user_sweep AS (
    WITH keyed AS (SELECT subset, residual, user_id::TEXT AS term_key FROM after_movie),
    grid AS (SELECT position, lam FROM grids WHERE term = 'user')
    SELECT 'user' AS term, * FROM ({{sweep_term}})
), after_user AS (
    SELECT r.* REPLACE (residual - coalesce(effect, 0) AS residual)
    FROM after_movie r LEFT JOIN (FROM user_sweep WHERE chosen) ON term_key = user_id::TEXT
), age_sweep AS (
    WITH keyed AS (SELECT subset, residual, age::TEXT AS term_key FROM after_user),
    grid AS (SELECT position, lam FROM grids WHERE term = 'age')
    SELECT 'age' AS term, * FROM ({{sweep_term}})
), after_age AS (
    SELECT r.* REPLACE (residual - coalesce(effect, 0) AS residual)
    FROM after_user r
    LEFT JOIN (FROM age_sweep WHERE chosen) ON term_key IS NOT DISTINCT FROM age::TEXT
), genres_sweep AS (
    WITH keyed AS (SELECT subset, residual, genres AS term_key FROM after_age),
    grid AS (SELECT position, lam FROM grids WHERE term = 'genres')
    SELECT 'genres' AS term, * FROM ({{sweep_term}})
), after_genres AS (
    SELECT r.* REPLACE (residual - coalesce(effect, 0) AS residual)
    FROM after_age r
    LEFT JOIN (FROM genres_sweep WHERE chosen) ON term_key IS NOT DISTINCT FROM genres
), dow_sweep AS (
    WITH keyed AS (SELECT subset, residual, dow::TEXT AS term_key FROM after_genres),
    grid AS (SELECT position, lam FROM grids WHERE term = 'dow')
    SELECT 'dow' AS term, * FROM ({{sweep_term}})
)
FROM movie_sweep UNION ALL FROM user_sweep UNION ALL FROM age_sweep
UNION ALL FROM genres_sweep UNION ALL FROM dow_sweep
