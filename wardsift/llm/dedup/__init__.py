"""Deduplication operators for exact duplicates, near-duplicates and repeated line sequences."""
