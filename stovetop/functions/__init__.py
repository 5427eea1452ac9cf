"""Column-level pieces: duration parsing, text matching, bands and rounded means."""
