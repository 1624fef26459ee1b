"""Report and mart plans built on cleaned and enriched transactions."""
