"""Queries that analyse relationships between prices, filings and posts."""
