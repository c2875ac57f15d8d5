"""Operators that prepare document collections for language-model training."""
