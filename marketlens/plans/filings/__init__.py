"""Queries on annual filings."""
