"""Restartable ingest streams over landing folders."""
