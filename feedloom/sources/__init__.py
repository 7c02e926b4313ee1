"""Readers that load tables, files and payloads into DataFrames."""
