"""Ingestion of polled snapshots and raw messages into staging."""
