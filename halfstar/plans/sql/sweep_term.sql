-- Refits one term on the residuals in `keyed` for each lambda in `grid` and scores each test row.
WITH candidates AS (
    SELECT position, lam, term_key, count(*) AS n, sum(residual) / (count(*) + lam) AS effect
    FROM keyed, grid
    WHERE subset = 'train'
    GROUP BY position, lam, term_key
), errors AS (
    SELECT tested.position, sqrt(favg((residual - coalesce(effect, 0)) ** 2)) AS rmse
    FROM (SELECT * FROM keyed, grid WHERE subset = 'test') tested
    LEFT JOIN candidates c
        ON c.position = tested.position AND c.term_key IS NOT DISTINCT FROM tested.term_key
    GROUP BY tested.position
)
SELECT *, position = (
           SELECT min(position) FROM errors WHERE rmse <= (SELECT min(rmse) FROM errors) + 1e-12
       ) AS chosen
FROM candidates JOIN errors USING (position)
