"""Preparation of text corpora for language-model training: quality rules, deduplication,
personal data, toxicity, source mixing, tokens, packing, exact vector search and chat formatting."""
