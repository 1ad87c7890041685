"""Operators for preparing text corpora: filters, deduplication, scoring, packing, archives and sharding."""
