SELECT dimension, segment, count(*) AS n, count(*) - count(prediction) AS n_missing,
       avg(rating) FILTER (prediction IS NOT NULL) AS mean_rating,
       avg(prediction) AS mean_prediction, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM (
    SELECT rating, prediction, unnest(['age', 'genres', 'dow', 'rating_year']) AS dimension,
           unnest([age::TEXT, genres, dow::TEXT, year(epoch_ms(ts * 1000))::TEXT]) AS segment
    FROM ({{score_holdout}})
)
GROUP BY dimension, segment
