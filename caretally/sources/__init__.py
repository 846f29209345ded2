"""Readers for source tables and the report files exported by source systems."""
