"""Incrementally update tables from streaming input."""
