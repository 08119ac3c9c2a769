WITH counts AS (
    SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS rating_year, rating, count(*) AS n
    FROM ({{valid_ratings}})
    GROUP BY rating_year, rating
)
SELECT *, n / sum(n) OVER (PARTITION BY rating_year) AS share,
       sum(n) OVER (PARTITION BY rating_year ORDER BY rating)
           / sum(n) OVER (PARTITION BY rating_year) AS cumulative_share
FROM counts
