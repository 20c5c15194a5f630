"""Named business measures, evaluated over the star schema with arbitrary groupings and filters."""
