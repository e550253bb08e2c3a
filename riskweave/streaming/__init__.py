"""Structured Streaming versions of the cleaning job and the running reports."""
