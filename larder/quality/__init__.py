"""Data quality tests for the built tables, and monitoring of raw data and its cleaning."""
