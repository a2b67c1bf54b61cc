"""Data I/O: declared schemas, versioned tables, scratch storage and feed files."""
