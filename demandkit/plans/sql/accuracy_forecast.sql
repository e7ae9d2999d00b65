-- MAPE of direct stored forecasts per series and model
WITH act AS (SELECT series_id, ds, max(y) AS actual FROM daily_demand GROUP BY series_id, ds),
direct AS (SELECT DISTINCT * FROM forecast_rows WHERE rep IS NULL),
scores AS (
  SELECT f.series_id, f.model, count(*) FILTER (WHERE mean IS NOT NULL AND actual IS NOT NULL AND actual <> 0) AS n_scored,
       count(*) FILTER (WHERE mean IS NOT NULL AND actual = 0) AS n_zero,
       avg(100 * abs(actual - mean) / abs(actual)) FILTER (WHERE mean IS NOT NULL AND actual <> 0) AS mape
  FROM direct f LEFT JOIN act a USING (series_id, ds) GROUP BY f.series_id, f.model)
SELECT * FROM scores
