"""Readers for stored tables, upload directories, CSV files, workbooks and completed exports."""
