"""Ranked lexical search over a K2-treap index of the term-document matrix."""
