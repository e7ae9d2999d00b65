-- snaive and tslm fitted without each series' last 28 dates, scored on them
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
train AS (SELECT * FROM prep p WHERE ds <= (SELECT max(ds) FROM prep q WHERE q.series_id = p.series_id) - 28),
sn_st AS (SELECT series_id, max(ds) AS T, count(*) AS n FROM train GROUP BY series_id),
sn_sd AS (SELECT a.series_id, avg(pow(a.y - b.y, 2)) AS s2 FROM train a JOIN train b
          ON a.series_id = b.series_id AND b.ds = a.ds - 7 GROUP BY a.series_id),
sn_fc AS (
  SELECT st.series_id, st.T + CAST(h AS INTEGER) AS ds, CAST(h AS INTEGER) AS h, p.y AS mean,
         sd.s2 * ((h - 1) // 7 + 1) AS variance
  FROM sn_st st CROSS JOIN range(1, 29) r(h)
  JOIN train p ON p.series_id = st.series_id AND p.ds = st.T + CAST(h AS INTEGER) - CAST(7 * ((h - 1) // 7 + 1) AS INTEGER)
  LEFT JOIN sn_sd sd ON sd.series_id = st.series_id
  WHERE st.n >= 8),
lm_t AS (
  SELECT series_id, ds, y, CAST(ds - min(ds) OVER (PARTITION BY series_id) + 1 AS DOUBLE) AS t, isodow(ds) AS wd,
         count(*) OVER (PARTITION BY series_id) AS nT, max(ds) OVER (PARTITION BY series_id) AS last
  FROM train),
lm_w AS (
  SELECT *, count(*) OVER (PARTITION BY series_id, wd) AS ns, avg(t) OVER (PARTITION BY series_id, wd) AS tbar,
         avg(y) OVER (PARTITION BY series_id, wd) AS ybar
  FROM lm_t),
lm_s AS (
  SELECT series_id, sum(pow(t - tbar, 2)) AS sxx, sum((t - tbar) * (y - ybar)) AS sxy,
         count(DISTINCT wd) AS nwd, any_value(nT) AS nT, any_value(last) AS last
  FROM lm_w GROUP BY series_id),
lm_e AS (
  SELECT w.series_id, sum(pow((y - ybar) - (sxy / sxx) * (t - tbar), 2)) AS sse
  FROM lm_w w JOIN lm_s s USING (series_id) WHERE sxx > 0 GROUP BY w.series_id),
lm_k AS (SELECT DISTINCT series_id, wd, ns, tbar, ybar FROM lm_w),
lm_f AS (
  SELECT s.series_id, h, s.last + CAST(h AS INTEGER) AS ds, s.nT + h AS tt, sxx, sxy / sxx AS b, sse / (s.nT - 8) AS s2
  FROM lm_s s JOIN lm_e e USING (series_id) CROSS JOIN range(1, 29) r(h)
  WHERE s.nT > 8 AND s.nwd = 7 AND s.sxx > 0),
lm_fc AS (
  SELECT f.series_id, f.ds, CAST(f.h AS INTEGER) AS h, k.ybar + f.b * (f.tt - k.tbar) AS mean,
         f.s2 * (1 + 1.0 / k.ns + pow(f.tt - k.tbar, 2) / f.sxx) AS variance
  FROM lm_f f JOIN lm_k k ON k.series_id = f.series_id AND k.wd = isodow(f.ds)),
fc AS (SELECT series_id, 'snaive' AS model, ds, mean FROM sn_fc UNION ALL SELECT series_id, 'tslm', ds, mean FROM lm_fc),
pairs AS (SELECT fc.series_id, fc.model, fc.mean, p.y AS actual FROM fc LEFT JOIN prep p USING (series_id, ds))
SELECT series_id, model, count(*) FILTER (WHERE mean IS NOT NULL AND actual IS NOT NULL AND actual <> 0) AS n_scored,
       count(*) FILTER (WHERE mean IS NOT NULL AND actual = 0) AS n_zero,
       avg(100 * abs(actual - mean) / abs(actual)) FILTER (WHERE mean IS NOT NULL AND actual <> 0) AS mape FROM pairs GROUP BY series_id, model
