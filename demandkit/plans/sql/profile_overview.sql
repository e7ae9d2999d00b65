-- type, rows, missing count and complete rate per column
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE invoice_no IS NULL) AS m1, count(*) FILTER (WHERE stock_code IS NULL) AS m2,
  count(*) FILTER (WHERE description IS NULL) AS m3, count(*) FILTER (WHERE quantity IS NULL) AS m4,
  count(*) FILTER (WHERE invoice_ts IS NULL) AS m5, count(*) FILTER (WHERE unit_price IS NULL) AS m6,
  count(*) FILTER (WHERE customer_id IS NULL) AS m7, count(*) FILTER (WHERE country IS NULL) AS m8,
  count(*) FILTER (WHERE ingest_ts IS NULL) AS m9 FROM invoice_lines)
SELECT column_name, data_type, n AS n_rows, m AS n_missing, CAST(n - m AS DOUBLE) / n AS complete_rate FROM (
  SELECT 'invoice_no' AS column_name, 'string' AS data_type, n, m1 AS m FROM c UNION ALL
  SELECT 'stock_code', 'string', n, m2 FROM c UNION ALL
  SELECT 'description', 'string', n, m3 FROM c UNION ALL
  SELECT 'quantity', 'bigint', n, m4 FROM c UNION ALL
  SELECT 'invoice_ts', 'timestamp_ntz', n, m5 FROM c UNION ALL
  SELECT 'unit_price', 'decimal(12,3)', n, m6 FROM c UNION ALL
  SELECT 'customer_id', 'bigint', n, m7 FROM c UNION ALL
  SELECT 'country', 'string', n, m8 FROM c UNION ALL
  SELECT 'ingest_ts', 'timestamp_ntz', n, m9 FROM c)
