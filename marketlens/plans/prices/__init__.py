"""Queries that load, validate and transform price data."""
