"""Pre-load data quality checks for files, coverage, clocks, point names and the device fleet."""
