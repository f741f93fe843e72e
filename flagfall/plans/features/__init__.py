"""Feature tables with one row per zone and hour."""
