"""Data quality checks on the source tables, to detect a broken extract before its metrics are published."""
