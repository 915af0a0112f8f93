"""Queries that run a streaming job over a recorded feed and return its stored result."""
