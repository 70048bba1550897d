"""Structured Streaming jobs over the raw feeds, one feed batch at a time, exactly once."""
