"""Data sources and storage: schemas, readers and stored tables."""
