"""Readers with explicit schemas, the batch ingest job and workbook decoding."""
