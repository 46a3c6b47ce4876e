"""Readers for log folders, suffix lists and the Parquet archive."""
