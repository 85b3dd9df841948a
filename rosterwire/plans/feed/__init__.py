"""Jobs that ingest, monitor and profile the raw feed."""
