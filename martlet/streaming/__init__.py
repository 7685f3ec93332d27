"""Structured Streaming jobs over arriving sales rows and landed change batches."""
