"""Structured Streaming jobs over the ticket export batches."""
