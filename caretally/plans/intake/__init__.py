"""Ingestion of landed workbooks and CSV files into typed tables."""
