-- The rows of `targets` with the `effects` of their variant. `raw` counts unseen keys as 0.
WITH looked_up AS (
    SELECT targets.*, mean.effect AS mu, m.effect AS b_movie, u.effect AS b_user,
           a.effect AS b_age, g.effect AS b_genres, d.effect AS b_dow,
           m.n AS movie_support, u.n AS user_support
    FROM targets
    LEFT JOIN (FROM effects WHERE term = 'mu') mean ON mean.variant = targets.variant
    LEFT JOIN (FROM effects WHERE term = 'movie') m
        ON m.variant = targets.variant AND m.term_key = movie_id::TEXT
    LEFT JOIN (FROM effects WHERE term = 'user') u
        ON u.variant = targets.variant AND u.term_key = user_id::TEXT
    LEFT JOIN (FROM effects WHERE term = 'age') a
        ON a.variant = targets.variant AND a.term_key IS NOT DISTINCT FROM age::TEXT
    LEFT JOIN (FROM effects WHERE term = 'genres') g
        ON g.variant = targets.variant AND g.term_key IS NOT DISTINCT FROM genres
    LEFT JOIN (FROM effects WHERE term = 'dow') d
        ON d.variant = targets.variant AND d.term_key = dow::TEXT
)
SELECT *, [b_movie, b_user, b_age, b_genres, b_dow] AS b,
       CAST(5 - list_count(b) AS INTEGER) AS unseen,
       mu + coalesce(list_sum(b), 0) AS raw,
       CASE WHEN raw > 5 THEN 5 WHEN raw < 0.5 THEN 0.5 ELSE raw END AS clamped
FROM looked_up
