WITH gains AS (
    SELECT ['movie', 'user', 'age', 'genres', 'dow'][step] AS term, user_id,
           (rating - list_sum([mu] || b[:step - 1])) ** 2
               - (rating - list_sum([mu] || b[:step])) ** 2 AS gain,
           gain - avg(gain) OVER (PARTITION BY step) AS deviation
    FROM ({{scored_ratings}}), range(1, 6) AS steps(step)
    WHERE subset = 'holdout'
), users AS (
    SELECT term, count(*) AS m, sum(gain) AS total, sum(deviation) AS deviation
    FROM gains
    GROUP BY term, user_id
)
SELECT term, CAST(sum(m) AS BIGINT) AS n, count(*) AS n_users, sum(total) / n AS gain,
       sqrt(sum(deviation ** 2)) / n AS standard_error, gain / nullif(standard_error, 0) AS z
FROM users
GROUP BY term
