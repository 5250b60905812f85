"""Data quality checks for the store and feeds: constraints, source reconciliation, outages and duplicates."""
