"""The snapshot layer: update, backfill, repair and read the history tables."""
