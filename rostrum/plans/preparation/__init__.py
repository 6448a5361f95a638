"""Jobs that validate the cleaned table, split it, and build feature vectors."""
