WITH bare AS ({{valid_ratings}})
SELECT * FROM ({{with_features}})
