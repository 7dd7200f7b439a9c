"""Structured Streaming jobs: the batch operators applied to micro-batches, with state."""
