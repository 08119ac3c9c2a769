SELECT DISTINCT event_id, user_id, movie_id, rating, ts FROM rating_feed WHERE {{is_valid}}
