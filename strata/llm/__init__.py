"""Operators for preparing language-model training text: tokenizing, mixing, filtering, deduplicating."""
