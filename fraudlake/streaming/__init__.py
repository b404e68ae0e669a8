"""Structured Streaming jobs over the bus feed: ingest sinks, velocity, dedup and live counts."""
