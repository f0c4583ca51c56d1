"""Operators for preparing training text: filtering, cleaning, deduplication, scoring and encoding."""
