"""Incremental loads and running aggregates over the feed as a stream."""
