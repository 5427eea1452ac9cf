"""Table readers, the strict JSON-lines scan, filter configs and output sinks."""
