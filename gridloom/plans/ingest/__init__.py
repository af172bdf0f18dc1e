"""Jobs that ingest raw source files into typed tables and stores."""
