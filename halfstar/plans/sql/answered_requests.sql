WITH asked AS (SELECT DISTINCT request_id, user_id, movie_id, ts FROM score_requests),
bare AS MATERIALIZED (FROM asked WHERE movie_id IS NOT NULL AND ts BETWEEN 0 AND 4102444799),
targets AS (SELECT *, 0 AS variant FROM ({{with_features}})),
effects AS ({{final_effects}})
SELECT asked.*, clamped AS prediction, unseen AS n_unseen,
       CASE
           WHEN unseen IS NULL THEN 'unusable'
           WHEN b_user IS NOT NULL THEN if(b_movie IS NOT NULL, 'known', 'new_movie')
           ELSE if(b_movie IS NOT NULL, 'new_user', 'new_both')
       END AS status
FROM asked LEFT JOIN ({{with_effects}}) USING (request_id)
