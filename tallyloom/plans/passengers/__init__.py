"""Exploratory analysis and prediction of passenger survival."""

LABEL_COL = "survived"
