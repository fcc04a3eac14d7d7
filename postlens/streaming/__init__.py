"""Structured Streaming jobs: ingest, labelling and daily counts over arriving files."""
