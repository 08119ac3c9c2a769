WITH compared AS (
    SELECT *, (sum(rating) OVER everyone - sum(rating) OVER own)
               / nullif(count(*) OVER everyone - count(*) OVER own, 0) AS peer
    FROM ({{valid_ratings}})
    WINDOW everyone AS (PARTITION BY movie_id), own AS (PARTITION BY movie_id, user_id)
)
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT ts // 86400) AS n_days, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, avg(peer) AS peer_mean
FROM compared
GROUP BY user_id
