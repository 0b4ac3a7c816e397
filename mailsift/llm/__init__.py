"""Preparation of training text: deduplication, filtering, language and quality labels, tokens, packing."""
