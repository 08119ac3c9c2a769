WITH pieces AS (SELECT *, string_split(line, '::') AS f FROM movie_lines)
SELECT line_id, file_name,
       if(regexp_full_match(f[1], ' *[+-]?[0-9]+ *'), TRY_CAST(f[1] AS BIGINT), NULL) AS movie_id,
       coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM pieces
