-- revenue and lines of cleaned sales per country
WITH clean AS (
  SELECT l.*, CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE quantity > 0 AND unit_price > 0 AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)
)
SELECT country, CAST(sum(revenue) AS DECIMAL(38,3)) AS revenue, count(*) AS n_lines FROM clean GROUP BY country
