"""Structured Streaming jobs that incrementally update targets, labels, totals and scores."""
