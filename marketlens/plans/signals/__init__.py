"""Queries for technical indicators, trading signals and market-wide statistics."""
