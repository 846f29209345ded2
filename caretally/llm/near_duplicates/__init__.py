"""Exact Jaccard similarity self-join on word shingles, using the pigeonhole principle over a partition of all shingles."""
