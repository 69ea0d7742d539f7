"""Operators that prepare text and web captures for language-model training."""
