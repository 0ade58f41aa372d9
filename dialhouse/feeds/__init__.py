"""Source-to-target transformations and deduplication rules for the three feeds."""
