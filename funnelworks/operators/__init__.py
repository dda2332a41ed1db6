"""Reusable DataFrame transformations that are robust to skewed keys."""
