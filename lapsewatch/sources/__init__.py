"""Billing table schemas and readers for Parquet folders, databases and dated snapshots."""
