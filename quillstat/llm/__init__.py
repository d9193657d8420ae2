"""Operators for preparing language-model training text, and the jobs that apply them to whole tables."""
