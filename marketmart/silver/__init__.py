"""Silver layer: typed tables deduplicated by key, with no reporting logic."""
