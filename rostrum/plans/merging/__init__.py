"""Jobs that merge the source tables, audit their keys and upsert race results."""
