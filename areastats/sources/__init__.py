"""Table schemas, readers, writers, ingestion and merge jobs."""
