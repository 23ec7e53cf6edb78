"""Readers and writers for input datasets, message logs and standalone files."""
