-- strengths, peak and trough, spikiness and remainder autocorrelation
WITH acf_s AS (
  SELECT series_id AS k, ds, remainder AS y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS pos,
         avg(remainder) OVER (PARTITION BY series_id) AS m, count(*) OVER (PARTITION BY series_id) AS n,
         max(remainder) OVER (PARTITION BY series_id) > min(remainder) OVER (PARTITION BY series_id) AS varies
  FROM series_components),
acf_den AS (SELECT k, sum((y - m) * (y - m)) AS den, any_value(n) AS n, bool_or(varies) AS varies FROM acf_s GROUP BY k),
acf_num AS (
  SELECT a.k, a.pos - b.pos AS lag, sum((a.y - a.m) * (b.y - b.m)) AS num
  FROM acf_s a JOIN acf_s b ON a.k = b.k AND a.pos - b.pos BETWEEN 1 AND 10 GROUP BY a.k, a.pos - b.pos),
acf_out AS (
  SELECT k, CAST(lag AS INTEGER) AS lag, CASE WHEN varies AND den > 0 THEN num / den END AS acf,
         1.959964 / sqrt(n) AS band
  FROM acf_num JOIN acf_den USING (k) WHERE lag < n),
base AS (
  SELECT *, CAST((ds - min(ds) OVER w) % 7 AS INTEGER) AS pos, count(*) OVER w AS n,
         remainder - avg(remainder) OVER w AS d
  FROM series_components WINDOW w AS (PARTITION BY series_id)),
b2 AS (SELECT *, sum(d * d) OVER (PARTITION BY series_id) AS ss FROM base),
loo AS (SELECT *, CASE WHEN n > 2 THEN (ss - d * d * n / (n - 1)) / (n - 2) END AS lv FROM b2),
agg AS (
  SELECT series_id, var_samp(remainder) AS vr, var_samp(trend + remainder) AS vtr, var_samp(season + remainder) AS vsr,
         first(pos ORDER BY season DESC, ds) AS peak, first(pos ORDER BY season, ds) AS trough,
         CAST(first(isodow(ds) ORDER BY season DESC, ds) AS INTEGER) AS peak_weekday,
         CAST(first(isodow(ds) ORDER BY season, ds) AS INTEGER) AS trough_weekday,
         var_samp(lv) AS spikiness
  FROM loo GROUP BY series_id),
ra AS (SELECT k AS series_id, max(acf) FILTER (WHERE lag = 1) AS e_acf1, sum(acf * acf) AS e_acf10 FROM acf_out GROUP BY k)
SELECT a.series_id, CASE WHEN vtr <> 0 THEN greatest(0, 1 - vr / vtr) END AS trend_strength,
       CASE WHEN vsr <> 0 THEN greatest(0, 1 - vr / vsr) END AS seasonal_strength,
       peak, trough, peak_weekday, trough_weekday, spikiness, e_acf1, e_acf10
FROM agg a LEFT JOIN ra USING (series_id)
