"""Structured Streaming jobs: file-by-file message ingest and live cell-hour volume."""
