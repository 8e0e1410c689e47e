"""Structured Streaming jobs that incrementally update scores, labels, error rates and models."""
