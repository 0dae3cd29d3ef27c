"""Evaluation of external models from their logged predictions."""
