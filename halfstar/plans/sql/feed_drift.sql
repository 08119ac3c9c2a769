WITH bare AS MATERIALIZED (({{valid_ratings}}) UNION ALL BY NAME ({{valid_events}})),
shares AS (
    SELECT feature,
           count(*) FILTER (event_id IS NULL)
               / (SELECT nullif(count(*) - count(event_id), 0) FROM bare) AS in_history,
           count(event_id) / (SELECT nullif(count(event_id), 0) FROM bare) AS in_feed
    FROM (
        SELECT event_id, unnest(['rating', 'age', 'genres', 'dow']) AS feature,
               unnest([rating::TEXT, age::TEXT, genres, dow::TEXT]) AS seen
        FROM ({{with_features}})
    )
    GROUP BY feature, seen
)
SELECT feature, count(*) AS n_values, sum(in_feed * (in_history = 0)::INTEGER) AS new_share,
       sum(abs(in_feed - in_history)) / 2 AS distance
FROM shares
GROUP BY feature
