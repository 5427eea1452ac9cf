"""DataFrame transforms: enrichment, filters, bad-record and aggregate reports, merges, groups, sketches."""
