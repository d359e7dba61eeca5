"""Stream ingest of the movies and ratings topics with Structured Streaming."""
