"""Loading, exploring and forecasting the audience ratings of film airings."""

RATING_COL = "tvr"
