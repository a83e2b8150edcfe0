"""The warehouse catalog, the manifest of objects declared in code, and their lineage."""
