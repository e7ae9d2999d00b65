-- lengths, blanks and distinct values per text column
WITH v AS (
  SELECT 'invoice_no' AS column_name, invoice_no AS s FROM invoice_lines UNION ALL
  SELECT 'stock_code', stock_code FROM invoice_lines UNION ALL
  SELECT 'description', description FROM invoice_lines UNION ALL
  SELECT 'country', country FROM invoice_lines)
SELECT column_name, count(*) FILTER (WHERE s IS NULL) AS n_missing,
       CAST(min(length(s)) AS INTEGER) AS min_length, CAST(max(length(s)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE s = '') AS n_empty,
       count(*) FILTER (WHERE s <> '' AND regexp_full_match(s, '[ \t\n\x0B\f\r]+')) AS n_whitespace,
       count(DISTINCT s) AS n_unique
FROM v GROUP BY column_name
