"""Feature engineering steps that are fitted on training data, saved, and applied to any DataFrame."""
