WITH together AS (
    SELECT *, favg(rating) OVER () AS mu
    FROM (({{valid_ratings}}) UNION ALL BY NAME ({{valid_events}}))
)
SELECT movie_id, count(*) AS n, count(event_id) AS n_feed, mu,
       sum(rating - mu) / (count(*) + 2.4) AS effect
FROM together
GROUP BY movie_id, mu
