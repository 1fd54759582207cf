"""End-to-end jobs that run the warehouse layers in order."""
