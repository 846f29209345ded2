"""Unsupervised probabilistic linkage of person records across systems (Fellegi and Sunter, 1969).

``profiles`` deduplicates records by their identity fields, ``candidates`` generates and compares candidate pairs,
``weights`` estimates the match weights, and ``persons`` resolves the links into person ids.
"""
