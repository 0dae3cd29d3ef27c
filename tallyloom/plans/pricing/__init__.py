"""Unit price modelling pipeline, from the raw order ledger and product master through to scoring."""
