"""Operators for preparing language-model training data: quality, language, duplicates, privacy, mixing, packing."""
