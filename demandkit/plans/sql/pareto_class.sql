-- revenue Pareto label at the 0.8 cut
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
), totals AS (
  SELECT product_code, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, sum(quantity) AS quantity,
         count(*) AS orders
  FROM rollup GROUP BY product_code
),
run AS (
  SELECT product_code, revenue,
         CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_code
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS running,
         sum(revenue) OVER () AS total
  FROM totals)
SELECT product_code, revenue, running,
       CASE WHEN CAST(running AS DECIMAL(18,3)) * 10 <= CAST(total AS DECIMAL(18,3)) * 8 THEN 'A' ELSE 'B' END AS cls
FROM run
