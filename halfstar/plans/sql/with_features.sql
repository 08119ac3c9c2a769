-- The rows of `bare` with their catalogue entry and calendar features.
SELECT bare.*, title, genres,
       TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS release_year,
       CAST(year(epoch_ms(ts * 1000)) - release_year AS INTEGER) AS age,
       CAST(dayofweek(epoch_ms(ts * 1000)) + 1 AS INTEGER) AS dow
FROM bare LEFT JOIN movies USING (movie_id)
