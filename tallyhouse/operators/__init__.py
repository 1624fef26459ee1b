"""DataFrame-to-DataFrame operators: dedup, cleaning, canonical rows, enrichment."""
