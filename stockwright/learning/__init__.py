"""Models trained with MLlib and scored on held-out data."""
