SELECT status, count(*) AS n_requests, count(rating) AS n_rated, avg(prediction - rating) AS bias,
       sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM ({{answered_requests}}) JOIN ({{request_outcomes}}) USING (request_id)
WHERE user_id IS NOT NULL AND status <> 'unusable'
GROUP BY status
