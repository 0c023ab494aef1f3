"""DataFrame operators: cleaning, deduplication, pairing and data quality."""
