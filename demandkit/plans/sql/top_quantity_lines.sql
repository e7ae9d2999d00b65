-- raw lines with the ten largest quantities, ties at the cut kept
SELECT * FROM invoice_lines
WHERE quantity >= (SELECT min(quantity) FROM (SELECT quantity FROM invoice_lines ORDER BY quantity DESC LIMIT 10))
