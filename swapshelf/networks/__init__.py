"""Graph analyses of donor-recipient relationships in the ledger."""
