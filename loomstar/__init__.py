"""loomstar: a Spark-native order warehouse and customer report for a handmade-goods marketplace.

The library loads batches from four differently shaped order sources into a star schema
(three type-1 dimensions and an order fact) and keeps a monthly customer report up to date
incrementally. Everything runs as DataFrame plans over Parquet; see README.md.

Layout:
    functions/   column expressions shared by every job (dates, money rounding, text folding)
    sources/     readers, schema validation, source joins and committed snapshots
    operators/   DataFrame -> DataFrame building blocks (star join, report, upsert, ids, ...)
    plans/       end-to-end jobs and analytics taking (spark, root) and returning a DataFrame
    streaming/   Structured Streaming variants of the staging and counting jobs
"""

__version__ = "0.1.0"
