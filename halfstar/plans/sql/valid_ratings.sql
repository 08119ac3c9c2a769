SELECT user_id, movie_id, rating, ts FROM ratings WHERE {{is_valid}}
