SELECT user_id, movie_id, rating, ts, title, genres, release_year, age, dow,
       mu, b_movie, b_user, b_age, b_genres, b_dow
FROM ({{scored_ratings}})
WHERE subset = 'dev'
