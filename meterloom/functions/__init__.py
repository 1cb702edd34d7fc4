"""Column expressions: cell values, timestamp arithmetic, CSV text, export names and units."""
