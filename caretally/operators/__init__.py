"""Generic DataFrame transformations, independent of any particular report.

Each assumes that the data may be heavily skewed towards a single key and documents how it handles the skew.
"""
