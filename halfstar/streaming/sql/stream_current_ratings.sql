SELECT user_id, movie_id, event_id, rating, ts, count(*) OVER pair AS n_events
FROM ({{valid_events}})
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC, event_id DESC) = 1
