"""Structured Streaming forms of the stateful jobs, with checkpoints."""
