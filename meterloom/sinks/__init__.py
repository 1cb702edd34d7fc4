"""Sinks for export folders with exact file names and for Parquet tables with idempotent writes."""
