WITH bare AS MATERIALIZED ({{valid_events}}),
targets AS (SELECT *, 0 AS variant FROM ({{with_features}})),
effects AS ({{final_effects}})
SELECT * FROM ({{with_effects}})
