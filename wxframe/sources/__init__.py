"""Table schemas and readers, payload parsers, request tables and forecast files."""
