"""Operators that clean, compare, score and mix text corpora for language-model training."""
