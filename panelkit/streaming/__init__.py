"""Incremental ingestion: batch upserts and Structured Streaming jobs with restartable state."""
