"""Ingest raw deliveries into tables: filter, validate, flatten into listing versions, and merge."""
