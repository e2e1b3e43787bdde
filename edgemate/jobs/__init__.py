"""Batch jobs that read and publish files or tables."""
