"""Structured Streaming jobs: the ratings and wiki sources read as streams of arriving files."""
