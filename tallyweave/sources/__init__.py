"""Data sources and sinks: input files and tables, output tables and databases."""
