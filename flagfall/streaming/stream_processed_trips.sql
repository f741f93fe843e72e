FROM $enrich_trips
