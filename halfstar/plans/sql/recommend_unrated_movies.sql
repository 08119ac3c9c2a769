WITH valid AS ({{valid_ratings}}),
bare AS (SELECT NULL::BIGINT AS user_id, movie_id, (SELECT max(ts) FROM valid) AS ts FROM movies),
targets AS (SELECT *, 0 AS variant FROM ({{with_features}})),
effects AS ({{final_effects}}),
candidates AS (
    SELECT movie_id, raw,
           row_number() OVER (
               ORDER BY round(list_sum([b_movie, b_age, b_genres]), 9) DESC, movie_id
           ) AS place
    FROM ({{with_effects}})
    WHERE b_movie IS NOT NULL
), users AS (
    SELECT user_id, effect, count(*) AS n_rated
    FROM valid JOIN effects ON term = 'user' AND term_key = user_id::TEXT
    GROUP BY user_id, effect
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS position,
       movie_id, raw + effect AS score
FROM users JOIN candidates ON place <= n_rated + 10
ANTI JOIN valid USING (user_id, movie_id)
QUALIFY position <= 10
