"""Readers for landed listing files, committed table versions, ingestion and
result sinks."""
