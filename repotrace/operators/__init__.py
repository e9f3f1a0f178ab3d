"""Relational building blocks used by the data products."""
