"""Jobs that build the hourly weather table and analyze how demand varies with weather."""
