"""Validation, profiling and preprocessing of the raw order ledger and product master."""
