WITH windowed AS (
    SELECT movie_id, rating,
           CAST(epoch_ms(ts * 1000) AS DATE) - CAST(days_back AS INTEGER) AS window_start,
           favg(rating) OVER (PARTITION BY window_start) AS mu
    FROM ({{valid_events}}), range(7) AS shifts(days_back)
), scores AS (
    SELECT window_start, movie_id, count(*) AS n, (sum(rating) + 2.4 * mu) / (n + 2.4) AS score
    FROM windowed
    GROUP BY window_start, mu, movie_id
)
SELECT window_start,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY round(score, 9) DESC, n DESC, movie_id
       ) AS INTEGER) AS position,
       movie_id, n, score
FROM scores
QUALIFY position <= 10
