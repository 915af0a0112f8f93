"""Queries that fit and apply price models."""
