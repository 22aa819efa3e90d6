"""Feed readers and table writers for files, the catalog, databases and scratch space."""
