-- mean of replicate forecasts per series and date
WITH bagged AS (
  SELECT series_id, ds, min(h) AS h, avg(mean) AS mean, count(mean) AS n_reps
  FROM (SELECT DISTINCT * FROM forecast_rows WHERE rep IS NOT NULL) GROUP BY series_id, ds)
SELECT * FROM bagged
