"""Bank ledger: node allocations, transaction profiles and balances."""
