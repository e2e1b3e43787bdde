"""Shared query plan utilities: lineage truncation, skew-safe joins and bounded block processing."""
