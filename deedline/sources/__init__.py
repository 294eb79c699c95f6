"""Readers of landed data (tables, stored listing pages, dropped CSV files) and table sinks."""
