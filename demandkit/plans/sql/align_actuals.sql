-- stored forecasts beside the actual day value
WITH act AS (SELECT series_id, ds, max(y) AS actual FROM daily_demand GROUP BY series_id, ds)
SELECT f.series_id, f.model, f.rep, f.ds, f.h, f.mean, a.actual, a.actual - f.mean AS error,
       CASE WHEN a.actual <> 0 THEN 100 * abs(a.actual - f.mean) / abs(a.actual) END AS ape
FROM forecast_rows f LEFT JOIN act a USING (series_id, ds)
