"""Operators for preparing language-model training text: scoring, deduplication, privacy, mixing and packing."""
