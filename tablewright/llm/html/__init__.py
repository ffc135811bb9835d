"""Main text extraction for web pages. See :mod:`.extraction` for the entry point."""
