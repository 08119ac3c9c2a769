WITH features AS ({{rating_features}}),
marked AS (SELECT *, len(regexp_extract_all(title, '\([0-9]{4}\)')) AS n_marks FROM movies),
problems (movie_id, problem) AS (
    SELECT movie_id, 'no_year' FROM marked WHERE coalesce(n_marks, 0) = 0
    UNION SELECT movie_id, 'several_years' FROM marked WHERE n_marks >= 2
    UNION SELECT movie_id, 'rated_before_release' FROM features WHERE age < 0
    UNION SELECT movie_id, 'no_genres' FROM movies WHERE genres IS NULL OR genres = ''
    UNION SELECT movie_id, 'shared_title' FROM movies
        WHERE title <> '' QUALIFY count(*) OVER (PARTITION BY title) > 1
    UNION SELECT movie_id, 'unlisted' FROM features ANTI JOIN movies USING (movie_id)
)
SELECT movie_id, problem, count(rating) AS n_ratings
FROM problems LEFT JOIN features USING (movie_id)
GROUP BY movie_id, problem
