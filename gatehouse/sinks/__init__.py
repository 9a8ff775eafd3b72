"""Idempotent sinks that make batch retries safe."""
