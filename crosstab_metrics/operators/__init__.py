"""Skew-tolerant DataFrame operators that stay distributed when one group dominates the data."""
