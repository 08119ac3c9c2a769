WITH keyed AS (
    SELECT subset = 'train' AS trains, rating - raw AS residual,
           unnest(['release_year', 'rating_year', 'month', 'hour', 'user_date', 'user_genres'])
               AS candidate,
           unnest([
               [release_year::TEXT], [year(moment)::TEXT], [month(moment)::TEXT],
               [hour(moment)::TEXT], [user_id::TEXT, moment::DATE::TEXT], [user_id::TEXT, genres]
           ]) AS term_key
    FROM (SELECT *, epoch_ms(ts * 1000) AS moment FROM ({{scored_tuning_rows}}))
), fitted AS (
    SELECT *, sum(residual) FILTER (trains) OVER w / (count(*) FILTER (trains) OVER w + 4.9) AS b
    FROM keyed WINDOW w AS (PARTITION BY candidate, term_key)
)
SELECT candidate, count(DISTINCT term_key) FILTER (trains) AS n_keys,
       count(*) FILTER (b IS NULL) AS n_unseen,
       sqrt(avg((residual - coalesce(b, 0)) ** 2) FILTER (NOT trains)) AS rmse,
       sqrt(avg(residual ** 2) FILTER (NOT trains)) AS base_rmse
FROM fitted
GROUP BY candidate
