"""Collusion and fraud detection from identity clusters and their order and repayment behaviour."""
