SELECT release_year, count(*) AS n, avg(rating) AS mean_rating, avg(age) AS mean_age,
       if(min(age) < max(age), regr_slope(rating, age), NULL) AS change_per_year
FROM ({{rating_features}})
GROUP BY release_year
