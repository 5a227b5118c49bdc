"""Connection event streams: ingest, current graph state and triangle closures."""
