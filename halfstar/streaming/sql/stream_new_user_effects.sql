SELECT user_id, count(*) AS n, count(*) - count(b_movie) AS n_new_movie,
       sum(rating - mu - coalesce(b_movie, 0)) / (count(*) + 4.9) AS effect, max(ts) AS last_ts
FROM ({{scored_events}})
WHERE b_user IS NULL
GROUP BY user_id
