"""Queries on stored posts."""
