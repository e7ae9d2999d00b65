-- units, revenue and invoices per calendar month with a chart label
WITH valid AS (
  SELECT l.*, CAST(invoice_ts AS DATE) AS ds, substring(stock_code, 1, 5) AS product_code,
         CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE country = 'United Kingdom' AND quantity > 0 AND unit_price > 0
    AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)
)
SELECT CAST(date_trunc('month', ds) AS DATE) AS month, strftime(date_trunc('month', ds), '%b %y') AS label,
       sum(quantity) AS quantity, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue,
       count(DISTINCT invoice_no) AS n_invoices
FROM valid GROUP BY 1, 2
