"""Structured Streaming variants of loading, deduplication, enrichment and daily totals."""
