-- latest non-null day value carried forward, no dates added
WITH days AS (
  SELECT series_id, ds, max(y) AS y, count(*) AS n_rows, count(DISTINCT y) AS n_values
  FROM daily_demand GROUP BY series_id, ds
),
f AS (SELECT series_id, ds, y, last_value(y IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ds
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_filled FROM days)
SELECT series_id, ds, y, y_filled, y IS NULL AND y_filled IS NOT NULL AS was_filled FROM f
