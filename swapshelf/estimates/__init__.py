"""Approximate ledger statistics computed with mergeable, bounded-size sketches."""
