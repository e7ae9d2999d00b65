-- MAPE of seasonal-naive one-step fits per series
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
),
bounds AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM days GROUP BY series_id),
grid AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds),
filled AS (SELECT g.series_id, g.ds, d.y, d.ds IS NULL AS was_gap FROM grid g LEFT JOIN days d USING (series_id, ds)),
carried AS (
  SELECT series_id, ds, last_value(y IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ds
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
  FROM filled),
prep AS (SELECT * FROM carried WHERE y IS NOT NULL),
pairs AS (SELECT a.series_id, a.y, b.y AS f FROM prep a JOIN prep b ON a.series_id = b.series_id AND b.ds = a.ds - 7),
sc AS (SELECT series_id, count(*) FILTER (WHERE y <> 0) AS n_scored, count(*) FILTER (WHERE y = 0) AS n_zero,
              avg(100 * abs(y - f) / abs(y)) FILTER (WHERE y <> 0) AS mape FROM pairs GROUP BY series_id)
SELECT s.series_id, coalesce(n_scored, 0) AS n_scored, coalesce(n_zero, 0) AS n_zero, mape
FROM (SELECT DISTINCT series_id FROM daily_demand) s LEFT JOIN sc USING (series_id)
