"""Model evaluation. Every function takes grouping columns, so many models can be evaluated in one pass."""
