"""Corpus operators for training data: archives, filters, deduplication, tokenizing, packing."""
