"""Pipelines for an annual developer survey whose CSV files vary in columns and column order.

The input has one row per CSV record: ``object_key``, ``record_no`` (0 is the header) and
``record_text``. ``sources.csv_files`` produces it from the raw files.
"""
