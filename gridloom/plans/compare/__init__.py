"""Welfare analysis and run comparison jobs."""
