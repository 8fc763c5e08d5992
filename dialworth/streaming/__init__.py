"""Structured Streaming versions of the jobs that process incoming data."""
