-- one quality line per series
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
),
q AS (SELECT series_id, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM days GROUP BY series_id),
r AS (SELECT *, lead(ds) OVER (PARTITION BY series_id ORDER BY ds) - ds - 1 AS run FROM days)
SELECT r.series_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_dates,
       count(*) FILTER (WHERE n_values >= 2) AS n_conflicts,
       max(ds) - min(ds) + 1 - count(*) AS n_missing_days,
       count(*) FILTER (WHERE run > 0) AS n_gaps,
       CAST(coalesce(max(run) FILTER (WHERE run > 0), 0) AS INTEGER) AS longest_gap,
       count(*) FILTER (WHERE y IS NULL) AS n_null, count(*) FILTER (WHERE y < 0) AS n_negative,
       count(*) FILTER (WHERE y < q1 - 3 * (q3 - q1) OR y > q3 + 3 * (q3 - q1)) AS n_outliers
FROM r JOIN q USING (series_id) GROUP BY r.series_id
