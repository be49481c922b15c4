"""Spark jobs for an installment lender: repayment, identity risk and data governance."""
