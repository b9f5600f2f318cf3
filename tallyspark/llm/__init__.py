"""Operators that clean, deduplicate and pack text corpora for model training."""
