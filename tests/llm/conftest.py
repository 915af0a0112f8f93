"""Disable the Hypothesis deadline, since the first call may have to load libraries."""

from hypothesis import settings

settings.register_profile("unhurried", deadline=None, database=None)
settings.load_profile("unhurried")
