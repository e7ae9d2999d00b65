-- distinct products and invoices and line count of valid home-market sales
WITH valid AS (
  SELECT l.*, CAST(invoice_ts AS DATE) AS ds, substring(stock_code, 1, 5) AS product_code,
         CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE country = 'United Kingdom' AND quantity > 0 AND unit_price > 0
    AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)
)
SELECT count(DISTINCT product_code) AS n_products, count(DISTINCT invoice_no) AS n_invoices, count(*) AS n_lines
FROM valid
