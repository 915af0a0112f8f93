"""Structured Streaming jobs over the post and price feeds. All resume from a checkpoint."""
