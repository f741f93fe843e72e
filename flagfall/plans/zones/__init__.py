"""Jobs that read the zone map and toll area files and derive spatial attributes for each zone."""
