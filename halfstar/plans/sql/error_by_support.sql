SELECT CAST(10 ** floor(log10(user_support + 0.5)) AS BIGINT) AS user_band,
       CAST(10 ** floor(log10(movie_support + 0.5)) AS BIGINT) AS movie_band,
       count(*) AS n, sqrt(avg((rating - prediction) ** 2)) AS rmse,
       sqrt(avg((rating - mu) ** 2)) AS mean_only_rmse
FROM ({{predicted_holdout}})
GROUP BY user_band, movie_band
