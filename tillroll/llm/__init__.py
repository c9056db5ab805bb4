"""Operators for preparing language-model training data: licence, toxicity,
personal-data and benchmark-leak scans, token counts, fingerprints, similarity
joins, deduplication, language-model scores and sequence packing."""
