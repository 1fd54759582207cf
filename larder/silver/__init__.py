"""Silver layer: cleaned, deduplicated products, exploded list attributes and parsed ingredient labels."""
