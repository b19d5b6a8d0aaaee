"""Readers with declared schemas, and writers for result tables."""
