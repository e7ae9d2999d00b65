-- span, counts, repeated and all-null dates and regular step per series
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
),
d AS (SELECT *, ds - lag(ds) OVER (PARTITION BY series_id ORDER BY ds) AS diff FROM days)
SELECT series_id, min(ds) AS first_ds, max(ds) AS last_ds, sum(n_rows) AS n_rows, count(*) AS n_dates,
       sum(n_rows) - count(*) AS n_repeated, count(*) FILTER (WHERE y IS NULL) AS n_null,
       CAST(nullif(list_reduce(list_prepend(0, list(diff) FILTER (WHERE diff IS NOT NULL)), lambda a, b: gcd(a, b)), 0) AS INTEGER) AS step,
       (sum(n_rows) = count(*)) AND count(*) > 1 AS is_regular
FROM d GROUP BY series_id
