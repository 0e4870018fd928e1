"""Structured Streaming jobs over the event log: ingest, running counters, dedupe."""
