-- eight equal-width bins per numeric column, empty bins included
WITH v AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM invoice_lines WHERE quantity IS NOT NULL UNION ALL
  SELECT 'unit_price', CAST(unit_price AS DOUBLE) FROM invoice_lines WHERE unit_price IS NOT NULL UNION ALL
  SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines WHERE customer_id IS NOT NULL),
b AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM v GROUP BY column_name),
grid AS (SELECT column_name, lo, hi, unnest(range(1, CASE WHEN hi > lo THEN 9 ELSE 2 END)) AS bin FROM b),
binned AS (
  SELECT v.column_name,
         CASE WHEN hi > lo THEN least(CAST(floor((x - lo) / ((hi - lo) / 8)) AS INTEGER) + 1, 8) ELSE 1 END AS bin,
         count(*) AS n
  FROM v JOIN b USING (column_name) GROUP BY 1, 2)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (g.bin - 1) * (hi - lo) / 8 ELSE lo END AS bin_lo,
       CASE WHEN hi > lo THEN lo + g.bin * (hi - lo) / 8 ELSE hi END AS bin_hi,
       coalesce(n, 0) AS n
FROM grid g LEFT JOIN binned USING (column_name, bin)
