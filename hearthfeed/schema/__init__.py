"""Schemas of the listing document and the tables derived from it."""
