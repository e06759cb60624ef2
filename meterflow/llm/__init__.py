"""Preparation of text corpora for language-model training: deduplication, quality, mixing, tokens, shards."""
