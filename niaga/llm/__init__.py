"""Preparing text corpora for language-model training: cleaning, deduplication, formatting and packing."""
