SELECT CAST(row_number() OVER (
           ORDER BY round(abs(rating - prediction), 9) DESC, user_id, movie_id, ts, rating
       ) AS INTEGER) AS position,
       user_id, movie_id, ts, title, rating, prediction, rating - prediction AS residual
FROM ({{predicted_holdout}})
QUALIFY position <= 100
