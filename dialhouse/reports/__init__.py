"""Reports on the deduplicated feeds. Each contact, evaluation and analysis is counted once, using its current row."""
