WITH bare AS ({{current_history}}),
described AS (FROM ({{with_features}}) WHERE age IS NULL OR age >= 0)
SELECT * FROM ({{full_fit}})
