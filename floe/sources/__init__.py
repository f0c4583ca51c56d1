"""Typed readers: tables, text lines, CSV lines and topic records."""
