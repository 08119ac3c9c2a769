-- The training and test rows with the effects of the preset model fitted on the training rows.
WITH targets AS (SELECT *, 0 AS variant FROM ({{tuning_features}})),
training AS (SELECT *, {{preset_lambdas}} AS lambdas FROM targets WHERE subset = 'train'),
effects AS ({{chain_effects}})
SELECT * FROM ({{with_effects}})
