-- rows per stock-code length in characters
SELECT CAST(length(stock_code) AS INTEGER) AS code_length, count(*) AS n_rows
FROM invoice_lines GROUP BY 1
