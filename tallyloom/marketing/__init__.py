"""Marketing-mix modelling on a weekly panel of markets: features, models, attribution and ROI."""
