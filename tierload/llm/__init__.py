"""Operators for preparing language-model training data: deduplication, filtering, scoring, tokenizing and packing."""
