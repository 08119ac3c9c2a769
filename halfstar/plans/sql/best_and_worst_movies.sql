WITH centred AS (SELECT movie_id, rating - favg(rating) OVER () AS excess FROM ({{valid_ratings}})),
effects AS (
    SELECT variant, movie_id, count(*) AS n, sum(excess) / (count(*) + lam) AS effect
    FROM centred, (VALUES ('plain', 0), ('regularised', 2.4)) AS variants(variant, lam)
    GROUP BY variant, lam, movie_id
)
SELECT variant, side,
       CAST(row_number() OVER (
           PARTITION BY variant, side ORDER BY direction * round(effect, 9), n DESC, movie_id
       ) AS INTEGER) AS position,
       movie_id, title, n, effect
FROM effects LEFT JOIN movies USING (movie_id),
     (VALUES ('best', -1), ('worst', 1)) AS sides(side, direction)
QUALIFY position <= 10
