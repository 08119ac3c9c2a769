WITH variants (variant, lambdas) AS (
    VALUES ('none', [2.4, 4.9, 0, 2.2, 0]::DOUBLE[]),
           ('movie', ['inf'::DOUBLE, 4.9, 0, 2.2, 0]),
           ('user', [2.4, 'inf'::DOUBLE, 0, 2.2, 0]),
           ('age', [2.4, 4.9, 'inf'::DOUBLE, 2.2, 0]),
           ('genres', [2.4, 4.9, 0, 'inf'::DOUBLE, 0]),
           ('dow', [2.4, 4.9, 0, 2.2, 'inf'::DOUBLE])
), tried AS (SELECT * FROM ({{tuning_features}}), variants),
training AS (FROM tried WHERE subset = 'train'),
targets AS (FROM tried WHERE subset = 'test'),
effects AS ({{chain_effects}}),
errors AS (
    SELECT variant AS left_out, count(*) AS n, sqrt(avg((rating - clamped) ** 2)) AS rmse
    FROM ({{with_effects}})
    GROUP BY variant
)
SELECT *, rmse / (SELECT nullif(rmse, 0) FROM errors WHERE left_out = 'none') AS relative_rmse
FROM errors
