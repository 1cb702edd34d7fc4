"""End-to-end batch jobs: export, validation, load, upsert and re-import."""
