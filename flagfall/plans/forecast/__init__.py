"""Next-hour forecasts of demand and fares per zone, with calibrated intervals."""
