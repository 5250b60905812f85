"""Test data builders, comparison helpers, and pure-Python reference implementations."""
