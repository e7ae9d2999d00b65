-- autocorrelation at lags 1..28 with the band
WITH acf_s AS (
  SELECT series_id AS k, ds, y AS y, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS pos,
         avg(y) OVER (PARTITION BY series_id) AS m, count(*) OVER (PARTITION BY series_id) AS n,
         max(y) OVER (PARTITION BY series_id) > min(y) OVER (PARTITION BY series_id) AS varies
  FROM series_components),
acf_den AS (SELECT k, sum((y - m) * (y - m)) AS den, any_value(n) AS n, bool_or(varies) AS varies FROM acf_s GROUP BY k),
acf_num AS (
  SELECT a.k, a.pos - b.pos AS lag, sum((a.y - a.m) * (b.y - b.m)) AS num
  FROM acf_s a JOIN acf_s b ON a.k = b.k AND a.pos - b.pos BETWEEN 1 AND 28 GROUP BY a.k, a.pos - b.pos),
acf_out AS (
  SELECT k, CAST(lag AS INTEGER) AS lag, CASE WHEN varies AND den > 0 THEN num / den END AS acf,
         1.959964 / sqrt(n) AS band
  FROM acf_num JOIN acf_den USING (k) WHERE lag < n)
SELECT k AS series_id, lag, acf, band FROM acf_out
