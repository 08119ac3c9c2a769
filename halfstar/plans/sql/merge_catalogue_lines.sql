WITH winners AS (
    SELECT * FROM ({{parsed_movie_lines}})
    WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
)
SELECT movie_id, w.title, w.genres,
       CASE
           WHEN m.movie_id IS NULL THEN 'inserted'
           WHEN w.title = m.title AND w.genres = m.genres THEN 'unchanged'
           ELSE 'updated'
       END AS outcome
FROM winners w LEFT JOIN movies m USING (movie_id)
UNION ALL
SELECT movie_id, title, genres, 'unchanged' FROM movies ANTI JOIN winners USING (movie_id)
