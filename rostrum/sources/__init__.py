"""Table I/O: schemas, readers, sinks and scratch storage."""
