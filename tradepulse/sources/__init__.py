"""Input tables, published CSV and partitioned tables, and broker messages."""
