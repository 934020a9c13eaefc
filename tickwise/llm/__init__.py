"""Operators that prepare text for language-model training: deduplication, filters, scans, encoding and sharding."""
