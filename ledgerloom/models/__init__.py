"""Models trained on ledger data to infer its missing values."""
