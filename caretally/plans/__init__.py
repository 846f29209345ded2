"""Batch jobs, one package per subject area.

In each package, ``records`` defines the cleaned records, ``steps`` exposes intermediate tables for tracing
a metric, and ``sql`` holds the DuckDB reference queries that the tests compare the jobs against. The
remaining modules contain the jobs.
"""
