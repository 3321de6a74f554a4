"""Preparing text corpora for language-model training: deduplication, quality rules,
mixing, sharding, text extraction, secret scanning and tokenisation on Spark."""
