-- bagged means in the common forecast layout
WITH bagged AS (
  SELECT series_id, ds, min(h) AS h, avg(mean) AS mean, count(mean) AS n_reps
  FROM (SELECT DISTINCT * FROM forecast_rows WHERE rep IS NOT NULL) GROUP BY series_id, ds)
SELECT series_id, 'bagged' AS model, ds, h, mean, 0.0 AS variance, mean AS lo80, mean AS hi80, mean AS lo95, mean AS hi95
FROM bagged WHERE n_reps > 0
