"""Operators for preparing large text corpora: archives, shards, search, mixing, filters, tokens, near copies."""
