-- ACF of each segment's filled 2024 series at lags 1..84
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
  FROM sgrid g LEFT JOIN units24 u USING (segment, ds)), acf_s AS (
  SELECT segment AS k, ds, y AS y, row_number() OVER (PARTITION BY segment ORDER BY ds) AS pos,
         avg(y) OVER (PARTITION BY segment) AS m, count(*) OVER (PARTITION BY segment) AS n,
         max(y) OVER (PARTITION BY segment) > min(y) OVER (PARTITION BY segment) AS varies
  FROM seg),
acf_den AS (SELECT k, sum((y - m) * (y - m)) AS den, any_value(n) AS n, bool_or(varies) AS varies FROM acf_s GROUP BY k),
acf_num AS (
  SELECT a.k, a.pos - b.pos AS lag, sum((a.y - a.m) * (b.y - b.m)) AS num
  FROM acf_s a JOIN acf_s b ON a.k = b.k AND a.pos - b.pos BETWEEN 1 AND 84 GROUP BY a.k, a.pos - b.pos),
acf_out AS (
  SELECT k, CAST(lag AS INTEGER) AS lag, CASE WHEN varies AND den > 0 THEN num / den END AS acf,
         1.959964 / sqrt(n) AS band
  FROM acf_num JOIN acf_den USING (k) WHERE lag < n)
SELECT k AS segment, lag, acf, band FROM acf_out
