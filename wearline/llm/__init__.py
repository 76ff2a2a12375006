"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

This package uses the library's shared helpers, but no other package depends on it.
"""
