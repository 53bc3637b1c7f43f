"""Operators for preparing language-model training text: scoring, filtering, archiving and packing."""
