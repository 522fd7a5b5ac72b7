"""Exact analyses of supply, demand and member behavior."""
