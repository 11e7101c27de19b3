"""DataFrame operators of the load: cleaning, deduplication, enrichment and gates."""
