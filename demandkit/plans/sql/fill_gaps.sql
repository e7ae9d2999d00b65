-- regular rows over each series' own span
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
),
bounds AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM days GROUP BY series_id),
grid AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds),
filled AS (SELECT g.series_id, g.ds, d.y, d.ds IS NULL AS was_gap FROM grid g LEFT JOIN days d USING (series_id, ds))
SELECT series_id, ds, y, was_gap FROM filled
