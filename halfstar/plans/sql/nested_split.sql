WITH first_split AS ({{split_holdout}}),
population AS (SELECT *, 2 AS seed, 5 AS parts FROM first_split WHERE subset = 'dev')
SELECT user_id, movie_id, rating, ts,
       CASE WHEN NOT held THEN 'train' WHEN cold_user OR cold_movie THEN 'dropped' ELSE 'test' END
           AS subset
FROM ({{stratified_sample}})
UNION ALL
SELECT * FROM first_split WHERE subset = 'holdout'
