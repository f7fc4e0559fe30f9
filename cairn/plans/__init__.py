"""End-to-end jobs over named tables, one module per subject area.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""
