WITH variants AS (
    SELECT 0 AS variant, [0, 0, 0, 0, 0] AS lambdas
    UNION ALL
    SELECT 1, list(lam ORDER BY term_order) FROM ({{choose_lambdas}})
), tried AS (SELECT * FROM ({{tuning_features}}), variants),
training AS (FROM tried WHERE subset = 'train'),
targets AS (FROM tried WHERE subset = 'test'),
effects AS ({{chain_effects}}),
guesses AS (
    SELECT step, rating, least(step // 2, 5) AS n_terms, list_count(b[:n_terms]) AS n_seen,
           CASE step
               WHEN 12 THEN clamped
               WHEN 13 THEN round_even(clamped * 2, 0) / 2
               ELSE list_sum([mu] || b[:n_terms])
           END AS guess
    FROM ({{with_effects}}), range(1, 14) AS steps(step)
    WHERE variant = if(step = 12, 1, step % 2)
)
SELECT CAST(step AS INTEGER) AS step,
       CASE step
           WHEN 1 THEN 'Mean only'
           WHEN 12 THEN 'All terms, regularised and clamped'
           WHEN 13 THEN 'All terms, regularised, clamped and rounded'
           ELSE array_to_string(
               ['Mean', 'movie', 'user', 'age', 'genres', 'dow'][:n_terms + 1], ' + '
           ) || if(step % 2 = 1, ' (regularised)', '')
       END AS method,
       count(*) AS n, count(*) FILTER (n_seen < n_terms) AS n_unseen,
       sqrt(favg((rating - guess) ** 2)) AS rmse
FROM guesses
GROUP BY guesses.step, n_terms
