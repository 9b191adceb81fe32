"""Generic ``DataFrame -> DataFrame`` operators with no school- or census-specific logic."""
