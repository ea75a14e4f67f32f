"""Structured Streaming jobs: keyed state kept in a checkpoint, changes
published to changelog sinks that can be replayed idempotently."""
