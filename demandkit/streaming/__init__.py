"""Incremental jobs: streaming aggregations with checkpointed state, a
workbook stream with a processed-file log, and day-by-day keyed merges."""
