"""Indicator analysis jobs: rankings, distributions, correlations and models."""
