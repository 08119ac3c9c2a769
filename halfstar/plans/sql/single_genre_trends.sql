WITH dated AS (
    SELECT rating, genres, CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS rating_year,
           count(*) OVER (PARTITION BY rating_year) AS n_year
    FROM ({{rating_features}})
)
SELECT genre, rating_year, count(*) AS n, avg(rating) AS mean_rating, count(*) / n_year AS share
FROM (SELECT *, unnest({{single_genres}}) AS genre FROM dated)
GROUP BY genre, rating_year, n_year
