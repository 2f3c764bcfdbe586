"""Reading the shop's source tables from files or a database, and snapshotting them."""

from clickcart.sources.tables import read_source, read_sources

__all__ = ["read_source", "read_sources"]
