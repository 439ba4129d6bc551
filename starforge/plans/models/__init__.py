"""Models trained on warehouse data to predict missing or future values."""
