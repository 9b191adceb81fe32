"""Readers for input tables and downloaded files, and writers for results."""
