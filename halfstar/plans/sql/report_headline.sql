SELECT count(*) FILTER (subset = 'dev') AS n_dev,
       count(*) FILTER (subset = 'holdout') AS n_holdout,
       count(prediction) FILTER (subset = 'holdout') AS n_scored,
       avg(rating) FILTER (subset = 'dev') AS mean_rating,
       sqrt(avg((rating - prediction) ** 2) FILTER (subset = 'holdout')) AS rmse_scored
FROM ({{scored_ratings}})
