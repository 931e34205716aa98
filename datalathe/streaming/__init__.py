"""Structured Streaming jobs that handle duplicate and arbitrarily late rows, and resume from checkpoints."""
