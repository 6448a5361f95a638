"""Jobs that evaluate models on their logged predictions."""
