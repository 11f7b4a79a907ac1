"""DataFrame operators: distinct counts, windows and the late rule, enrichment, metric roll-ups, snapshots."""
