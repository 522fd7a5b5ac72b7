"""Shared column expressions, implemented using only built-in Spark functions."""
