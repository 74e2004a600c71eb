"""Preparing text corpora for language-model training: fingerprints, scoring, filtering,
near-duplicate and passage removal, sharding, mixing, tokenising and vector search."""
