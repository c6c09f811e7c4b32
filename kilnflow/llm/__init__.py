"""Preparing text corpora for language-model training: scoring, filtering, deduplicating, mixing, sharding."""
