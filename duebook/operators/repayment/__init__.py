"""Repayment analytics: curves, streaks, collections, balances and rankings.

The ledger can be heavily skewed towards a single plan. Operators therefore aggregate it by plan
before joining, or salt the join, and only use windows whose size is bounded by the date range.
"""
