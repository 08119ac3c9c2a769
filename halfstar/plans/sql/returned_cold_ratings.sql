SELECT user_id, movie_id, rating, ts, cold_user, cold_movie
FROM ({{holdout_sample}})
WHERE cold_user OR cold_movie
