"""Jobs that ingest CSV exports and document dumps."""
