WITH population AS (
    SELECT l_orderkey, l_linenumber, l_partkey, l_returnflag, l_extendedprice AS price
    FROM lineitem WHERE isfinite(l_extendedprice)
), quartiles AS (
    SELECT quantile_cont(price, [0, 0.25, 0.5, 0.75]) AS q FROM population
), stratified AS (
    SELECT population.*,
           CAST(price > q[2] AND q[2] > q[1] AS INTEGER)
               + CAST(price > q[3] AND q[3] > q[2] AS INTEGER)
               + CAST(price > q[4] AND q[4] > q[3] AS INTEGER) AS stratum,
           md5(concat('1|', l_orderkey, '|', l_linenumber, '|', l_partkey)) AS draw
    FROM population, quartiles
), drawn AS (
    SELECT *,
           (row_number() OVER (PARTITION BY stratum ORDER BY draw, price, l_returnflag NULLS FIRST)
               - 1) * 10 < count(*) OVER (PARTITION BY stratum) AS held
    FROM stratified
), labelled AS (
    SELECT *,
           held AND NOT bool_and(held) OVER (PARTITION BY l_partkey)
               AND NOT bool_and(held) OVER (PARTITION BY l_orderkey) AS held_out,
           if(held_out, NULL, price) AS seen
    FROM drawn
), with_mean AS (
    SELECT *, favg(seen) OVER () AS mu FROM labelled
), with_part AS (
    SELECT *, sum(seen - mu) OVER w / (count(seen) OVER w + 2.4) AS b1
    FROM with_mean WINDOW w AS (PARTITION BY l_partkey)
), with_order AS (
    SELECT *, sum(seen - mu - b1) OVER w / (count(seen) OVER w + 4.9) AS b2
    FROM with_part WINDOW w AS (PARTITION BY l_orderkey)
)
SELECT l_orderkey, l_linenumber, l_partkey, l_returnflag, price AS l_extendedprice, stratum,
       if(held_out, 'holdout', 'dev') AS subset,
       mu + b1 + b2 + avg(seen - mu - b1 - b2) OVER (PARTITION BY l_returnflag) AS prediction
FROM with_order
