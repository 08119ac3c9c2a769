SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, ts, rating) AS INTEGER) AS position,
       user_id, movie_id, rating AS actual_rating, title AS movie_title, genres,
       mu AS mean_rating, b_movie AS movie_predictor, b_user AS user_predictor,
       age AS years_since_release, b_age AS years_since_release_predictor,
       b_genres AS genre_predictor, b_dow AS day_predictor, prediction AS estimated_rating
FROM ({{score_holdout}})
QUALIFY position <= 6
