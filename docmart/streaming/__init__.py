"""Structured Streaming jobs. State is stored in tables committed with each micro-batch."""
