"""Streaming forms of the operators and helpers to run, stop and resume them."""
