"""Preparing documents for language-model training: deduplication, tokens, packing, filters."""
