-- interpolated quartiles of day values per series
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
)
SELECT series_id, count(y) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3,
       quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqr
FROM days GROUP BY series_id
