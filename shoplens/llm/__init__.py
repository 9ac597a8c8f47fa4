"""Preparation of text corpora for language-model training: quality, duplicates, languages, packing, web archives."""
