"""Gold layer: a star schema with one fact row per order item."""
