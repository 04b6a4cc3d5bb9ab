"""Structured Streaming jobs over delivered-email rows as they land."""
