"""Readers and writers for file formats and stored tables."""
