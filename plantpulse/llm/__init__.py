"""Operators for preparing text corpora at scale: filtering, deduplication, counting and packing."""
