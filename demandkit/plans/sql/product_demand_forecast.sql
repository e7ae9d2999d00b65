-- seasonal-naive validation of every product's own filled daily series
WITH valid AS (
  SELECT substring(stock_code, 1, 5) AS product_code, CAST(invoice_ts AS DATE) AS ds, quantity
  FROM invoice_lines l
  WHERE country = 'United Kingdom' AND quantity > 0 AND unit_price > 0 AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)),
units AS (SELECT product_code, ds, CAST(sum(quantity) AS DOUBLE) AS y FROM valid GROUP BY product_code, ds),
b AS (SELECT product_code, min(ds) AS lo, max(ds) AS hi FROM units GROUP BY product_code),
g AS (SELECT product_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM b),
s AS (SELECT g.product_code, g.ds, last_value(u.y IGNORE NULLS) OVER (PARTITION BY g.product_code ORDER BY g.ds
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
      FROM g LEFT JOIN units u USING (product_code, ds)),
c AS (SELECT max(ds) - 28 AS cut FROM units),
v AS (SELECT s.product_code, s.ds, s.y, src.y AS mean
      FROM s CROSS JOIN c
      LEFT JOIN s src ON src.product_code = s.product_code
        AND src.ds = s.ds - CAST(7 * ((s.ds - c.cut - 1) // 7 + 1) AS INTEGER)
      WHERE s.ds > c.cut)
SELECT b.product_code,
       CAST((SELECT count(*) FROM s WHERE s.product_code = b.product_code AND s.ds <= (SELECT cut FROM c)) AS INTEGER) AS n_fit,
       CAST(count(v.mean) FILTER (WHERE v.y <> 0) AS INTEGER) AS n_scored,
       CAST(count(v.mean) FILTER (WHERE v.y = 0) AS INTEGER) AS n_zero,
       avg(100 * abs(v.y - v.mean) / v.y) FILTER (WHERE v.mean IS NOT NULL AND v.y <> 0) AS mape
FROM b LEFT JOIN v USING (product_code) GROUP BY b.product_code
