"""Operators and jobs that prepare text collections for language-model training."""
