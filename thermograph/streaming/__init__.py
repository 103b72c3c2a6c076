"""Structured Streaming jobs: yearly statistics kept current from reading
streams, and landing files parsed and summarised as they arrive."""
