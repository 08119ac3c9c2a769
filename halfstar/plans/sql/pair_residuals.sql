SELECT user_id, movie_id, avg(rating - raw) AS residual
FROM scored WHERE subset = 'dev'
GROUP BY user_id, movie_id
