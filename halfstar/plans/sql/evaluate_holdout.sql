SELECT (SELECT count(*) FROM ratings) - n_dev - n_holdout AS n_invalid, n_dev, n_holdout,
       n_holdout - n_scored AS n_missing, rmse_scored,
       if(n_scored = n_holdout, rmse_scored, NULL) AS rmse
FROM ({{report_headline}})
