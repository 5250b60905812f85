"""Readers and writers for landed tables and files, the versioned store, SQL views and JDBC."""
