"""Structured Streaming jobs over web events: ingest, geo enrichment, sessions, sinks."""
