"""End-to-end jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``articles.parquet``, ``customers.parquet``
and ``purchases.parquet``.
"""
