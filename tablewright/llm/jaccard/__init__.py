"""Exact Jaccard similarity join on word shingles. See :mod:`.join` for the entry point."""
