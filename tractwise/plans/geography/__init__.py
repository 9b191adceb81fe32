"""Geospatial jobs: boundary maintenance, point-in-polygon assignment, proximity and adjacency."""
