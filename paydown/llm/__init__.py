"""Prepare text corpora for language-model training: filter, deduplicate, redact and pack."""
