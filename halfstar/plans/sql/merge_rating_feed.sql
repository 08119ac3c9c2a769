SELECT user_id, movie_id, rating, ts, origin
FROM (
    SELECT user_id, movie_id, rating, ts, event_id, 'feed' AS origin FROM rating_feed
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 0, 'history' FROM ratings
)
WHERE {{is_valid}}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC, origin, event_id DESC, rating DESC
) = 1
