"""Catalogue views, ratings, title additions, data quality checks and export."""
