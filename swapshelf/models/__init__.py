"""Predictive and clustering models trained on the exchange's history."""
