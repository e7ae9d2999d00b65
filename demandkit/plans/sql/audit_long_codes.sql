-- first ten distinct suffixed (code, description) pairs
SELECT stock_code, description FROM (
  SELECT DISTINCT stock_code, description FROM invoice_lines WHERE length(stock_code) > 5
) ORDER BY stock_code, description NULLS FIRST LIMIT 10
