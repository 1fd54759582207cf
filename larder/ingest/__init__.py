"""Ingestion: land crawled pages as CSV files and load them into the raw table."""
