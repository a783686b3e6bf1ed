"""Operators that prepare a text corpus for model training, from filtering to packed sequences."""
