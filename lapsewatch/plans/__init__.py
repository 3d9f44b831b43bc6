"""Lazy billing DataFrames shared across jobs: expiring items, their customers and recipients."""
