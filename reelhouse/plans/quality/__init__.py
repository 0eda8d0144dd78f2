"""Data quality checks for API responses, raw snapshots and the warehouse."""
