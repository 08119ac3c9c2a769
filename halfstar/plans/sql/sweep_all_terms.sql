-- Sweeps the five terms on the rows in `tuning`, over their usual grids.
WITH grids AS (
    SELECT term, unnest(range(1, n + 1)) AS position, (start + position - 1) / per_unit AS lam
    FROM (VALUES ('movie', 10, 21, 10), ('user', 40, 21, 10), ('age', 40, 21, 2),
                 ('genres', 20, 11, 10), ('dow', 1, 20, 1)) AS spans(term, start, n, per_unit)
)
SELECT * FROM ({{sweep_grids}})
