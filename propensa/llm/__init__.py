"""Text preprocessing for LLM training: extraction, filtering, deduplication, scans and token files.

Nothing else in the library depends on this package.
"""
