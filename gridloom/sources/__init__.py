"""Readers and writers for tables, raw input files, case files and stores."""
