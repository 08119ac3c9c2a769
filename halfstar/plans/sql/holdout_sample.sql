WITH population AS (SELECT *, 1 AS seed, 10 AS parts FROM ({{valid_ratings}}))
SELECT * FROM ({{stratified_sample}})
