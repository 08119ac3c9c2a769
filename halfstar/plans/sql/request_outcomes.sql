SELECT request_id, event_id, rating, e.ts - r.ts AS delay_seconds
FROM (
    SELECT DISTINCT request_id, user_id, movie_id, if(ts BETWEEN 0 AND 4102444799, ts, NULL) AS ts
    FROM score_requests
) r
LEFT JOIN ({{valid_events}}) e
    ON e.user_id = r.user_id AND e.movie_id = r.movie_id AND e.ts BETWEEN r.ts AND r.ts + 86400
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1
