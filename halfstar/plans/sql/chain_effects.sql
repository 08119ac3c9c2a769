-- Fits one model per `variant` of the rows in `training`, which carry their five `lambdas`.
WITH with_mean AS (
    SELECT *, favg(rating) OVER (PARTITION BY variant) AS mu FROM training
), with_movie AS (
    SELECT *, sum(rating - mu) OVER w / (count(*) OVER w + lambdas[1]) AS b1
    FROM with_mean WINDOW w AS (PARTITION BY variant, movie_id)
), with_user AS (
    SELECT *, sum(rating - mu - b1) OVER w / (count(*) OVER w + lambdas[2]) AS b2
    FROM with_movie WINDOW w AS (PARTITION BY variant, user_id)
), with_age AS (
    SELECT *, sum(rating - mu - b1 - b2) OVER w / (count(*) OVER w + lambdas[3]) AS b3
    FROM with_user WINDOW w AS (PARTITION BY variant, age)
), with_genres AS (
    SELECT *, sum(rating - mu - b1 - b2 - b3) OVER w / (count(*) OVER w + lambdas[4]) AS b4
    FROM with_age WINDOW w AS (PARTITION BY variant, genres)
), fitted AS (
    SELECT *, sum(rating - mu - b1 - b2 - b3 - b4) OVER w / (count(*) OVER w + lambdas[5]) AS b5
    FROM with_genres WINDOW w AS (PARTITION BY variant, dow)
)
SELECT variant, term, term_key, count(*) AS n, min(effect) AS effect
FROM (
    SELECT variant,
           unnest(['mu', 'movie', 'user', 'age', 'genres', 'dow']) AS term,
           unnest([NULL, movie_id::TEXT, user_id::TEXT, age::TEXT, genres, dow::TEXT]) AS term_key,
           unnest([mu, b1, b2, b3, b4, b5]) AS effect
    FROM fitted
)
GROUP BY variant, term, term_key
