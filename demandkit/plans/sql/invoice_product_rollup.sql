-- units and revenue per product, date and invoice
WITH valid AS (
  SELECT l.*, CAST(invoice_ts AS DATE) AS ds, substring(stock_code, 1, 5) AS product_code,
         CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE country = 'United Kingdom' AND quantity > 0 AND unit_price > 0
    AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)
), rollup AS (
  SELECT product_code, ds, invoice_no, sum(quantity) AS quantity,
         CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue
  FROM valid GROUP BY product_code, ds, invoice_no
)
SELECT * FROM rollup
