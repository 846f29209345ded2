"""Helpers that build inputs for the tests and compute expected results."""
