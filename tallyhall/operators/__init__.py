"""DataFrame operators: dimensions and source checks, enrichment, duplicates, conformance, reconciliation, quality and
monitoring."""
