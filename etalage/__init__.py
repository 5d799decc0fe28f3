"""Retail analytics for a four-store clothing shop, built on Spark.

Each job is a function from DataFrames to DataFrames (``etalage.operators``),
composed into runnable jobs over a folder of Parquet tables (``etalage.plans``),
with streaming forms for the payment-event feed (``etalage.streaming``).
"""

__version__ = "0.1.0"
