"""Parent-child structures: their history and their hierarchies."""
