"""Operators for preparing language-model training data: dedup, filtering, mixing, sharding, archives."""
