"""Structured Streaming jobs that incrementally maintain graphs, matchings and claim verdicts."""
