"""Exploratory analysis and house value modelling for census blocks."""

FEATURES = [
    "east_km",
    "north_km",
    "median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
]
TARGET_COL = "median_house_value"
