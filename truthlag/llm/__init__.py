"""Text preprocessing for LLM training: extraction, cleaning, deduplication and data mixing.

Nothing else in the library depends on this package.
"""
