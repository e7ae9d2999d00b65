-- countries at or above the tenth largest revenue, ranked
WITH clean AS (
  SELECT l.*, CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE quantity > 0 AND unit_price > 0 AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)
),
r AS (SELECT country, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue FROM clean GROUP BY country)
SELECT country, revenue, CAST(1 + (SELECT count(*) FROM r r2 WHERE r2.revenue > r.revenue) AS INTEGER) AS rank
FROM r WHERE revenue >= (SELECT min(revenue) FROM (SELECT revenue FROM r ORDER BY revenue DESC LIMIT 10))
