"""Operators for preparing text corpora: filtering, deduplication, packing and archives."""
