"""Reusable DataFrame transformations that stay parallel on skewed data."""
