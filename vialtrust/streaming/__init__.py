"""Incremental jobs over feed deliveries read with Structured Streaming."""
