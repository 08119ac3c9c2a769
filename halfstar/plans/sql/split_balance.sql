SELECT subset, rating, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share,
       sum(count(*)) OVER (PARTITION BY rating) / sum(count(*)) OVER () AS overall_share
FROM ({{nested_split}})
GROUP BY subset, rating
