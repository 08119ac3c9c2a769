WITH valid AS ({{valid_ratings}}),
checks (check_name, n_rows) AS (
    SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
    UNION ALL SELECT 'bad_rating', count(*) FROM ratings
        WHERE isnan(rating) OR rating < 0.5 OR rating > 5
    UNION ALL SELECT 'bad_ts', count(*) FROM ratings WHERE ts < 0 OR ts > 4102444799
    UNION ALL SELECT 'valid', count(*) FROM valid
    UNION ALL SELECT 'off_step', count(*) FROM valid WHERE rating * 2 <> floor(rating * 2)
    UNION ALL SELECT 'unlisted_movie', count(*) FROM valid ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
        FROM valid
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM valid
)
SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM checks
