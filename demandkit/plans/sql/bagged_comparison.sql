-- bagged against direct damped forecasts on the same actuals
WITH bagged AS (
  SELECT series_id, ds, min(h) AS h, avg(mean) AS mean, count(mean) AS n_reps
  FROM (SELECT DISTINCT * FROM forecast_rows WHERE rep IS NOT NULL) GROUP BY series_id, ds), act AS (SELECT series_id, ds, max(y) AS actual FROM daily_demand GROUP BY series_id, ds),
bs AS (SELECT DISTINCT series_id FROM forecast_rows WHERE rep IS NOT NULL),
fc AS (SELECT series_id, 'bagged' AS model, ds, mean FROM bagged WHERE n_reps > 0
       UNION ALL
       SELECT DISTINCT f.series_id, f.model, f.ds, f.mean FROM forecast_rows f JOIN bs USING (series_id)
       WHERE f.rep IS NULL AND f.model = 'hw_damped'),
sc AS (SELECT fc.series_id, fc.model, count(*) FILTER (WHERE mean IS NOT NULL AND actual IS NOT NULL AND actual <> 0) AS n_scored,
       count(*) FILTER (WHERE mean IS NOT NULL AND actual = 0) AS n_zero,
       avg(100 * abs(actual - mean) / abs(actual)) FILTER (WHERE mean IS NOT NULL AND actual <> 0) AS mape FROM fc LEFT JOIN act a USING (series_id, ds) GROUP BY fc.series_id, fc.model)
SELECT bs.series_id, m.model, coalesce(n_scored, 0) AS n_scored, coalesce(n_zero, 0) AS n_zero, mape
FROM bs CROSS JOIN (VALUES ('bagged'), ('hw_damped')) m(model) LEFT JOIN sc USING (series_id, model)
