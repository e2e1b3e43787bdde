"""Readers and writers for edge files, Parquet inputs and batch-updated tables."""
