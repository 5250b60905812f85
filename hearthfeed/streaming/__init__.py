"""Structured Streaming jobs. Each persists its output and state in a store."""
