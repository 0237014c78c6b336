"""Corpus preparation for language-model training: filters, deduplication, mixing, packing and token storage."""
