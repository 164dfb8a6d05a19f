"""Training-data operators: token counts, redaction, deduplication, scoring, packing and search."""
