"""Jobs that recommend where taxis can earn the most."""
