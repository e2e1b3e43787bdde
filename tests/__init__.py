"""Tests for edgemate. Set TEST_DATA_DIR to the folder containing the sample tables."""
