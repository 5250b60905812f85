"""Listing change history, which the store's current-state tables do not retain."""
