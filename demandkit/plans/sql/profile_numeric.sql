-- mean, sample sd and interpolated quantiles per numeric column
WITH v AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM invoice_lines UNION ALL
  SELECT 'unit_price', CAST(unit_price AS DOUBLE) FROM invoice_lines UNION ALL
  SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       quantile_cont(x, 0.0) AS p0, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 1.0) AS p100
FROM v GROUP BY column_name
