SELECT user_id, movie_id, rating, ts, nullif(title, 'NA') AS title, nullif(genres, 'NA') AS genres
FROM ratings LEFT JOIN movies USING (movie_id)
