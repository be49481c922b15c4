"""Streaming jobs. Each consumes a feed in the input folder and keeps a stored result up to date.

A job processes the available files and returns its result. When restarted with the same
`output_dir`, it resumes from its checkpoint. `TriggerConfig` sets the micro-batch size or keeps the
job running. The `_sql` modules hold DuckDB reference queries that the tests use to verify results.
"""
