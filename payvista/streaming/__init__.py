"""Structured Streaming jobs: live ingest into the stored tables and watchlist refresh."""
