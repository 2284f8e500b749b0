"""Preparing text for language-model training: deduplication, filtering, labelling, search and encoding."""
