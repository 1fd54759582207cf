"""Larder: a food-product catalogue warehouse on PySpark."""

__version__ = "0.1.0"
