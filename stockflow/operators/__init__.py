"""DataFrame -> DataFrame operators: enrichment, stock aggregation, flow (delta)."""
