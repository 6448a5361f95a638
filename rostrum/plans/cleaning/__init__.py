"""Jobs that profile the wide table and transform it into the cleaned table."""
