"""Operators for preparing text corpora: cleaning, deduplication, mixing, tokenising, scoring and search."""
