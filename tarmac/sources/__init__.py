"""Readers for the delivered tables, CSV files and raw feed lines."""
