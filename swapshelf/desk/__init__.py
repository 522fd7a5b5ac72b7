"""Operational queries for desk staff. Each reads the export or dataset in the `source` directory."""
