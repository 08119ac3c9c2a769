WITH clocks AS (
    SELECT rating, time_zone, epoch_ms(ts * 1000) AS utc,
           timezone(time_zone, to_timestamp(ts)) AS there
    FROM ({{valid_ratings}}), unnest(['UTC', 'America/New_York', 'Asia/Tokyo']) AS zones(time_zone)
)
SELECT time_zone, CAST(dayofweek(there) + 1 AS INTEGER) AS dow, count(*) AS n,
       avg(rating) AS mean_rating,
       count(*) FILTER (dayofweek(there) <> dayofweek(utc)) AS n_other_day,
       count(*) FILTER (year(there) <> year(utc)) AS n_other_year
FROM clocks
GROUP BY time_zone, dow
