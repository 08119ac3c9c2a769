SELECT movie_id, movies.movie_id IS NOT NULL AS listed, title, count(rating) AS n,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       median(rating) AS median_rating, stddev_samp(rating) AS sd_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({{valid_ratings}}) FULL JOIN movies USING (movie_id)
GROUP BY ALL
