"""Record matching: comparables, copied photos, duplicates, publisher networks and relistings."""
