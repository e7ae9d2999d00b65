-- (y on ds, y on ds - k) for k = 1..9 outside January
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
),
v AS (SELECT series_id, ds, y FROM days WHERE y IS NOT NULL AND month(ds) <> 1)
SELECT a.series_id, a.ds, CAST(r.k AS INTEGER) AS k, CAST(isodow(a.ds) AS INTEGER) AS weekday, a.y, b.y AS y_lag
FROM v a CROSS JOIN range(1, 10) r(k) JOIN v b ON b.series_id = a.series_id AND b.ds = a.ds - CAST(r.k AS INTEGER)
