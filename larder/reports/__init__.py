"""Reports on brands, categories, countries and ingredients."""
