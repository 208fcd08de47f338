"""Data sources and sinks: the catalog, published tables and CSV stage folders."""
