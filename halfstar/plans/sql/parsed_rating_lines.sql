WITH pieces AS (SELECT *, regexp_split_to_array(line, '::|\t') AS f FROM rating_lines),
typed AS (
    SELECT file_name, len(f) AS n_fields,
           if(regexp_full_match(f[1], ' *[+-]?[0-9]+ *'), TRY_CAST(f[1] AS BIGINT), NULL)
               AS user_id,
           if(regexp_full_match(f[2], ' *[+-]?[0-9]+ *'), TRY_CAST(f[2] AS BIGINT), NULL)
               AS movie_id,
           if(regexp_full_match(f[3], ' *[+-]?[0-9]+(\.[0-9]+)? *'), TRY_CAST(f[3] AS DOUBLE), NULL)
               AS rating,
           if(regexp_full_match(f[4], ' *[+-]?[0-9]+ *'), TRY_CAST(f[4] AS BIGINT), NULL) AS ts
    FROM pieces
)
SELECT *,
       CASE
           WHEN n_fields <> 4 THEN 'bad_shape'
           WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL
               THEN 'bad_number'
           WHEN {{is_valid}} THEN 'accepted'
           ELSE 'out_of_range'
       END AS outcome
FROM typed
