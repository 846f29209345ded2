"""Leaked credential detection: broad regexes find candidates, and a random forest filters out false positives."""
