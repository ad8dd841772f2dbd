"""Training-data operators: sharding, formatting, deduplication, scans, scoring and tokens."""
