"""DataFrame -> DataFrame operators: staging, resolution, enrichment, look-back counts, checks."""
