"""Data governance: masking, applying and auditing changes, and data quality checks."""
