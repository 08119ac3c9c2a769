SELECT user_id, movie_id, rating, ts, stratum, held FROM ({{holdout_sample}})
