"""orderlake: retail order ingestion and sales analytics on Apache Spark.

Captured admin pages and order summary exports become typed orders, customers
and line items, kept current by repeatable keyed merges in batch or streaming,
and reported as DataFrames.  See the README for the layout.
"""

__version__ = "0.1.0"
