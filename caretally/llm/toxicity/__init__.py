"""Toxicity scoring with a weighted finite-state grammar whose vocabulary can be learned from labels."""
