"""demandkit: retail demand analytics and forecasting on Spark DataFrames.

The library turns raw invoice lines into cleaned sales, product classes and
daily demand series, repairs and diagnoses those series, and fits, scores
and bags forecasts for any number of series in parallel.

Layout:
    sources    - explicit-schema readers, batch ingest, workbook decoding
    functions  - column expressions shared by the operators
    operators  - DataFrame -> DataFrame building blocks
    plans      - end-to-end jobs that take (spark, tables_dir)
    streaming  - incremental and streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
