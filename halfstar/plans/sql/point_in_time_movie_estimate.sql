SELECT *, avg(rating) OVER earlier AS mu_before, count(*) OVER earlier_of_movie AS n_before,
       (coalesce(sum(rating) OVER earlier_of_movie, 0) + 2.4 * mu_before) / (n_before + 2.4)
           AS estimate
FROM ({{valid_ratings}})
WINDOW earlier AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       earlier_of_movie AS (
           PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )
