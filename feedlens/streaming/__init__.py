"""Checkpointed Structured Streaming jobs over the bus."""
