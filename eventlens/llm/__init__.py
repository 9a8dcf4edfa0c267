"""Preparing text corpora for language-model training: cleaning, filtering, de-duplication, formatting and packing."""
