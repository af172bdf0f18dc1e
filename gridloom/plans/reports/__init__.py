"""Reports on individual solved runs."""
