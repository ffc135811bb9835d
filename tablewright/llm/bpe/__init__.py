"""Byte-pair encoding (BPE) with an existing tokenizer file. See :mod:`.columns` for the main API."""
