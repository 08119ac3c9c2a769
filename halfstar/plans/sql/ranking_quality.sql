WITH placed AS (
    SELECT user_id, movie_id, rating,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id, ts, rating
           ) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal_place
    FROM ({{predicted_holdout}})
)
SELECT user_id, count(*) AS n,
       sum(rating / log2(place + 1)) FILTER (place <= 10)
           / sum(rating / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ndcg,
       arg_min(movie_id, place) AS top_movie_id, arg_min(rating, place) AS top_rating
FROM placed
GROUP BY user_id
HAVING count(*) >= 2
