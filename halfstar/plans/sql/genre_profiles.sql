SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       stddev_samp(rating) / sqrt(count(*)) AS standard_error
FROM ({{rating_features}})
GROUP BY genres
