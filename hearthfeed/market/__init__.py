"""Market analytics over the stored listings: prices, supply, portals and publishers."""
