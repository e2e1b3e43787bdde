"""Graph and matching operators over DataFrames."""
