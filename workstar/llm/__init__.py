"""Corpus preparation for language-model training: duplicates, filters, mixing and tokens."""
