"""Preparing text corpora for language models: cleaning, deduplication, scoring and formatting."""
