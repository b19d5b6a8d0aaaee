"""Structured Streaming jobs over leave entries and separations."""
