"""Retention rules that limit stored data by age, row count and payload size."""
