"""One record per school: eligibility, coordinates, indicators and the published document."""
