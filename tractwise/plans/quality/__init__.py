"""Data quality checks for inputs, indicators and published documents. Each returns a findings table."""
