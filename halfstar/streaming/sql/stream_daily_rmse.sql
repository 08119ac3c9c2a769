SELECT CAST(epoch_ms(ts * 1000) AS DATE) AS rating_date, count(*) AS n,
       count(*) FILTER (unseen > 0) AS n_unseen, avg(rating) AS mean_rating,
       avg(clamped) AS mean_prediction, sqrt(avg((rating - clamped) ** 2)) AS rmse
FROM ({{scored_events}})
GROUP BY rating_date
