"""Structured Streaming jobs over delivered lines and person records."""
