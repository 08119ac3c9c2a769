SELECT age, count(*) AS n, avg(rating) AS mean_rating FROM ({{rating_features}}) GROUP BY age
