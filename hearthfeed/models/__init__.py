"""Spark ML models trained on the listings and the log."""
