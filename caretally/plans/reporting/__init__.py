"""Outputs that combine multiple indicators: dashboards, summaries and the daily run."""
