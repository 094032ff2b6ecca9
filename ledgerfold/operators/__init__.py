"""DataFrame transformations for pairing, netting, balances, checks and reports."""
