"""Scoring models fitted on the loan book."""
