"""Entity matching for products, brands, countries and categories."""
