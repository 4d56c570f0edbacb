"""Structured Streaming jobs that keep report figures current as sheet rows arrive."""
