-- cleaned sales whose five-character prefix is not a plain number
WITH clean AS (
  SELECT l.*, CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE quantity > 0 AND unit_price > 0 AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)
)
SELECT DISTINCT stock_code, description FROM clean
WHERE NOT coalesce(regexp_full_match(substring(stock_code, 1, 5), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)
