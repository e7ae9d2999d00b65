-- distinct (code, description) with codes shorter than five characters
SELECT DISTINCT stock_code, description FROM invoice_lines WHERE length(stock_code) < 5
