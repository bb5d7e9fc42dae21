"""Operators for building training corpora: duplicates, search, scoring, packing, mixing."""
