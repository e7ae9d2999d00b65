-- rows and late rows per arrival date and first data issue
WITH tagged AS (
  SELECT CAST(ingest_ts AS DATE) AS ingest_date,
         CASE WHEN EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no) THEN 'excluded_invoice'
              WHEN quantity <= 0 THEN 'non_positive_quantity'
              WHEN unit_price <= 0 THEN 'non_positive_price'
              WHEN length(stock_code) NOT IN (5, 6) THEN 'non_product_code' ELSE 'ok' END AS issue,
         ingest_ts > invoice_ts + INTERVAL 1 DAY AS late
  FROM invoice_lines l)
SELECT ingest_date, issue, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late
FROM tagged GROUP BY ingest_date, issue
