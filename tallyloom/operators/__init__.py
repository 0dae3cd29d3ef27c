"""Table operators: dataset-agnostic DataFrame transformations."""
