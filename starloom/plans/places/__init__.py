"""Geospatial jobs based on coordinates rather than place names: regions, markets, neighbours and relocations."""
