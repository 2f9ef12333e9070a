"""Readers and writers: JSON lines, CSV, word-vector text, feature stores,
model bundles."""
