"""The ledger of copies: balances, cached counters, credit guards and desk statements."""
