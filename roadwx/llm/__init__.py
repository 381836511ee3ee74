"""Preparation of language-model training data: cleaning, deduplication, scoring, tokens."""
