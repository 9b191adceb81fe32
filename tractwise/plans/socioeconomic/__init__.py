"""Population census indicators per area, and the pipeline that publishes them."""
