"""Table sources and sinks: raw extracts, folders, the catalog and shared scratch space."""
