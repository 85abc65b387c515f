"""Corpus preparation for language-model training: filtering, de-duplication, redaction, formatting and packing."""
