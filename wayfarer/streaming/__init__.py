"""Structured Streaming jobs: windowed streams with a per-message late rule, enrichment, topic transforms."""
