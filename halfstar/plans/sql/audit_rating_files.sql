SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (outcome = 'bad_number') AS n_bad_number,
       count(*) FILTER (outcome = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (outcome = 'accepted') AS n_accepted,
       min(ts) FILTER (outcome = 'accepted') AS first_ts,
       max(ts) FILTER (outcome = 'accepted') AS last_ts
FROM ({{parsed_rating_lines}})
GROUP BY file_name
