"""Almoner loads, validates and analyses a star-schema mart of social-assistance data on Spark."""

__version__ = "0.2.0"
