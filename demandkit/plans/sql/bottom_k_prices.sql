-- ten lowest-priced raw lines with a full tie-break
SELECT * FROM invoice_lines ORDER BY unit_price, invoice_no, stock_code, invoice_ts, quantity, description NULLS FIRST, customer_id NULLS FIRST, country, ingest_ts LIMIT 10
