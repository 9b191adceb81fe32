"""School metrics per municipality, neighbourhood and tract, and the pipeline that publishes them."""
