SELECT * FROM ({{scored_ratings}}) WHERE subset = 'holdout' AND prediction IS NOT NULL
