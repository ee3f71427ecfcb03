"""Preparation of text corpora for language-model training: filters, deduplication, packing and token storage."""
