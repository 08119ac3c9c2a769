SELECT band, count(*) AS n, avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
       count(*) FILTER (rating < band) AS n_lower, count(*) FILTER (rating = band) AS n_equal,
       count(*) FILTER (rating > band) AS n_higher
FROM (SELECT *, round_even(prediction * 2, 0) / 2 AS band FROM ({{predicted_holdout}}))
GROUP BY band
