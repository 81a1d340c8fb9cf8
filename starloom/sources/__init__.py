"""Data sources and sinks: exports, stored tables, the landing folder, databases and the web API."""
