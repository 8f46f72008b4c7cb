"""Operators for preparing language-model training data: near-duplicates, tokenising, quality, packing."""
