SELECT movie_id, count(*) AS approx_n, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM ({{valid_ratings}})
GROUP BY movie_id
QUALIFY approx_n * 200 >= n_total
