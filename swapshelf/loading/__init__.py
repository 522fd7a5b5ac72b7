"""Bulk loading of text tuples into the declared tables."""
