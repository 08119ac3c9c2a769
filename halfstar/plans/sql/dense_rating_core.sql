WITH RECURSIVE links AS (SELECT DISTINCT user_id, movie_id FROM ({{valid_ratings}})),
peeled (user_id, movie_id, settled) AS (
    SELECT *, false FROM links
    UNION ALL
    SELECT user_id, movie_id, bool_and(strong) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                   AND count(*) OVER (PARTITION BY movie_id) >= 5 AS strong
        FROM peeled WHERE NOT settled
    )
    QUALIFY strong
)
SELECT kind, id, count(settled) AS n_core, count(*) AS n_all
FROM (
    SELECT unnest(['user', 'movie']) AS kind, unnest([user_id, movie_id]) AS id, settled
    FROM links LEFT JOIN (FROM peeled WHERE settled) USING (user_id, movie_id)
)
GROUP BY kind, id
HAVING n_core > 0
