"""Per-key ordering, joins and row numbering that stay parallel under heavy key skew."""
