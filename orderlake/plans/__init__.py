"""Runnable jobs: each reads the lakehouse tables under a data folder, applies the
operators and returns (or stores) the result. Every job takes ``(spark, data_dir)``
plus keyword parameters with reproducible defaults."""
