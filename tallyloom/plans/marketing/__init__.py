"""Marketing-mix modelling plans for the weekly panel, as individual stages and as an end-to-end pipeline."""
