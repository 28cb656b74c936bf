"""Operators that prepare text corpora for training: deduplication, filtering, scoring, tokenizing."""
