"""Jobs that process the yearly time series of school indicators."""
