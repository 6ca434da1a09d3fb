"""Spark jobs that reconcile bank extracts, consolidate survey files and keep market history."""

__version__ = "0.1.0"
