"""Table-wide constraint checks, plus deletes and id changes that preserve referential integrity."""
