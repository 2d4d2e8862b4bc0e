"""Model training jobs. Each model is evaluated on held-out data."""
