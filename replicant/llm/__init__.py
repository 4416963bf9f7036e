"""Operators that prepare text, page and vector corpora for language-model training."""
