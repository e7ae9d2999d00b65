-- products per revenue class and order class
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
), classes AS (
  SELECT product_code, revenue, orders,
         CASE WHEN CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_code
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,3)) * 10
                   <= CAST(sum(revenue) OVER () AS DECIMAL(18,3)) * 8 THEN 'A' ELSE 'B' END AS ab,
         CASE WHEN sum(orders) OVER (ORDER BY orders DESC, revenue DESC, product_code
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10
                   <= sum(orders) OVER () * 8 THEN 'H' ELSE 'L' END AS hl
  FROM totals
)
SELECT k.ab, count(c.product_code) FILTER (WHERE c.hl = 'H') AS n_h,
       count(c.product_code) FILTER (WHERE c.hl = 'L') AS n_l
FROM (VALUES ('A'), ('B')) k(ab) LEFT JOIN classes c ON c.ab = k.ab GROUP BY k.ab
