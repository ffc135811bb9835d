"""Corpus preparation for language model training. The rest of the library does not depend on it.

Operators that add columns overwrite any column with the same name and preserve all others.
Words are delimited by ASCII whitespace: spaces, tabs and line breaks.
"""
