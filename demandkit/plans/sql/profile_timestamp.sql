-- earliest, latest, median and distinct count per timestamp column
WITH v AS (
  SELECT 'invoice_ts' AS column_name, invoice_ts AS t FROM invoice_lines UNION ALL
  SELECT 'ingest_ts', ingest_ts FROM invoice_lines),
e AS (SELECT column_name, t, epoch_us(t) AS us FROM v),
o AS (SELECT column_name, us, row_number() OVER (PARTITION BY column_name ORDER BY us) - 1 AS r,
             count(us) OVER (PARTITION BY column_name) AS n FROM e WHERE us IS NOT NULL),
med AS (SELECT column_name,
               CAST(floor((min(us) FILTER (WHERE r = (n - 1) // 2) + min(us) FILTER (WHERE r = n // 2)) / 2) AS BIGINT) AS mus
        FROM o GROUP BY column_name)
SELECT e.column_name, count(*) FILTER (WHERE t IS NULL) AS n_missing, min(t) AS min_ts, max(t) AS max_ts,
       make_timestamp(any_value(med.mus)) AS median_ts, count(DISTINCT t) AS n_unique
FROM e LEFT JOIN med USING (column_name) GROUP BY e.column_name
