"""Reading, landing and ingesting feeds; the versioned table store."""
