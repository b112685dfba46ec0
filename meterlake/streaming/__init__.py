"""Structured Streaming jobs over arriving trip files and the live trip feed."""
