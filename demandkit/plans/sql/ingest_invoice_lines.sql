-- every raw line with its derived columns and first data issue
SELECT l.*, CAST(invoice_ts AS DATE) AS ds, substring(stock_code, 1, 5) AS product_code,
       CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,3)) AS revenue,
       CASE WHEN EXISTS (SELECT 1 FROM invoice_exclusions e WHERE e.invoice_no = l.invoice_no) THEN 'excluded_invoice'
            WHEN quantity <= 0 THEN 'non_positive_quantity'
            WHEN unit_price <= 0 THEN 'non_positive_price'
            WHEN length(stock_code) NOT IN (5, 6) THEN 'non_product_code' END AS issue
FROM invoice_lines l
