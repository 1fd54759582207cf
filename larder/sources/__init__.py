"""Schemas, input readers and warehouse tables."""
