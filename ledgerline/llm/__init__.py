"""Operators that prepare text and web corpora for training language models."""
