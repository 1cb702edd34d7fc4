"""Jobs that learn from the readings: units, faults, load shapes, baselines, changes and renames."""
