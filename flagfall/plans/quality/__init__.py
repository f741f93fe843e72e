"""Data quality checks and audits for the raw files and the processed table."""
