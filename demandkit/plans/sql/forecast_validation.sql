-- AH seasonal-naive forecast of the last 28 days against actuals
WITH valid AS (
  SELECT l.*, CAST(invoice_ts AS DATE) AS ds, substring(stock_code, 1, 5) AS product_code,
         CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue
  FROM invoice_lines l
  WHERE country = 'United Kingdom' AND quantity > 0 AND unit_price > 0 AND length(stock_code) IN (5, 6)
    AND NOT EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no)),
rollup AS (SELECT product_code, ds, invoice_no, sum(quantity) AS quantity, sum(revenue) AS revenue
           FROM valid GROUP BY product_code, ds, invoice_no),
totals AS (SELECT product_code, sum(revenue) AS revenue, count(*) AS orders FROM rollup GROUP BY product_code),
classes AS (
  SELECT product_code,
         CASE WHEN CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_code
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,3)) * 10
                   <= CAST(sum(revenue) OVER () AS DECIMAL(18,3)) * 8 THEN 'A' ELSE 'B' END
      || CASE WHEN sum(orders) OVER (ORDER BY orders DESC, revenue DESC, product_code
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10
                   <= sum(orders) OVER () * 8 THEN 'H' ELSE 'L' END AS segment
  FROM totals),
units AS (SELECT c.segment, r.ds, CAST(sum(r.quantity) AS DOUBLE) AS y
          FROM rollup r JOIN classes c USING (product_code) GROUP BY c.segment, r.ds),
units24 AS (SELECT * FROM units WHERE ds >= DATE '2024-01-01' AND ds < DATE '2025-01-01'),
sbounds AS (SELECT segment, min(ds) AS lo, max(ds) AS hi FROM units24 GROUP BY segment),
sgrid AS (SELECT segment, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM sbounds),
seg AS (
  SELECT g.segment, g.ds,
         last_value(u.y IGNORE NULLS) OVER (PARTITION BY g.segment ORDER BY g.ds
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
         u.ds IS NULL AS was_gap
  FROM sgrid g LEFT JOIN units24 u USING (segment, ds)),
ah AS (SELECT ds, y FROM seg WHERE segment = 'AH'),
t AS (SELECT max(ds) AS T FROM ah),
fit AS (SELECT ah.* FROM ah CROSS JOIN t WHERE ds <= T - 28),
s2 AS (SELECT avg(pow(a.y - b.y, 2)) AS s2 FROM fit a JOIN fit b ON b.ds = a.ds - 7),
fc AS (
  SELECT t.T - 28 + CAST(h AS INTEGER) AS ds, CAST(h AS INTEGER) AS h, src.y AS mean, s2 * ((h - 1) // 7 + 1) AS variance
  FROM t CROSS JOIN range(1, 29) r(h) CROSS JOIN s2
  JOIN fit src ON src.ds = t.T - 28 + CAST(h AS INTEGER) - CAST(7 * ((h - 1) // 7 + 1) AS INTEGER))
SELECT fc.ds, fc.h, ah.y, fc.mean, fc.variance, fc.mean - 1.2815515655446 * sqrt(fc.variance) AS lo80, fc.mean + 1.2815515655446 * sqrt(fc.variance) AS hi80,
       fc.mean - 1.9599639845401 * sqrt(fc.variance) AS lo95, fc.mean + 1.9599639845401 * sqrt(fc.variance) AS hi95,
       CASE WHEN ah.y <> 0 THEN 100 * abs(ah.y - fc.mean) / abs(ah.y) END AS ape
FROM fc LEFT JOIN ah USING (ds)
