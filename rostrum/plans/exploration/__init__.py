"""Jobs that explore the cleaned table before any model is trained."""
