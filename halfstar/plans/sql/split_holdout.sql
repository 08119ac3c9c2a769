SELECT user_id, movie_id, rating, ts,
       if(held AND NOT cold_user AND NOT cold_movie, 'holdout', 'dev') AS subset
FROM ({{holdout_sample}})
