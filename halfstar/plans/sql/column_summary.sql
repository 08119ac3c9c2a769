SELECT column_name, count(x) AS n, count(*) - count(x) AS n_null, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (
    SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'release_year', 'age', 'dow'])
               AS column_name,
           unnest([user_id, movie_id, rating, ts, release_year, age, dow]) AS x
    FROM ({{rating_features}})
)
GROUP BY column_name
