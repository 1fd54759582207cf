"""The gold layer: dimensions, bridges and the nutrition fact table."""
