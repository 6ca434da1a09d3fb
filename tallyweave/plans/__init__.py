"""Batch jobs and reports, one package per domain.

In each package the modules take DataFrames and output paths. Its ``queries`` module runs them on
a directory of input tables, and its ``sql`` directory holds independent SQL reference queries.
"""
