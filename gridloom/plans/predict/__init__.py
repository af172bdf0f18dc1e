"""Machine learning models trained on solved runs."""
