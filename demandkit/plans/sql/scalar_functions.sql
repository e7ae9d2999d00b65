-- per raw line: the scalar expressions of the analysis, side by side
SELECT invoice_no, stock_code,
       CAST(length(stock_code) AS INTEGER) AS code_length,
       substring(stock_code, 1, 5) AS prefix,
       'code ' || stock_code AS label,
       TRY_CAST(substring(stock_code, 1, 5) AS DOUBLE) AS prefix_number,
       TRY_CAST(trunc(unit_price) AS INTEGER) AS price_int,
       description IS NULL AS description_missing,
       CAST(invoice_ts AS DATE) AS ds,
       CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(invoice_ts AS DATE) - 7 AS week_before,
       strftime(date_trunc('month', invoice_ts), '%b %y') AS month_label,
       CASE WHEN quantity > 0 THEN 'sale' ELSE 'return' END AS kind,
       country IN ('United Kingdom') AS home_market,
       CASE WHEN quantity <> 0 THEN CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price / quantity AS DOUBLE) END AS price_back,
       quantity >= 1 AND NOT (unit_price <= 0) AS positive_sale,
       CASE WHEN quantity > 0 THEN log10(quantity) END AS log10_quantity
FROM invoice_lines
