-- seasonal-naive 28-day forecast of each prepared series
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
prep AS (SELECT * FROM carried WHERE y IS NOT NULL), sn_st AS (SELECT series_id, max(ds) AS T, count(*) AS n FROM prep GROUP BY series_id),
sn_sd AS (SELECT a.series_id, avg(pow(a.y - b.y, 2)) AS s2 FROM prep a JOIN prep b
          ON a.series_id = b.series_id AND b.ds = a.ds - 7 GROUP BY a.series_id),
sn_fc AS (
  SELECT st.series_id, st.T + CAST(h AS INTEGER) AS ds, CAST(h AS INTEGER) AS h, p.y AS mean,
         sd.s2 * ((h - 1) // 7 + 1) AS variance
  FROM sn_st st CROSS JOIN range(1, 29) r(h)
  JOIN prep p ON p.series_id = st.series_id AND p.ds = st.T + CAST(h AS INTEGER) - CAST(7 * ((h - 1) // 7 + 1) AS INTEGER)
  LEFT JOIN sn_sd sd ON sd.series_id = st.series_id
  WHERE st.n >= 8)
SELECT series_id, ds, h, mean, variance, mean - 1.2815515655446 * sqrt(variance) AS lo80, mean + 1.2815515655446 * sqrt(variance) AS hi80,
       mean - 1.9599639845401 * sqrt(variance) AS lo95, mean + 1.9599639845401 * sqrt(variance) AS hi95 FROM sn_fc
