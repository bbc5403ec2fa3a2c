"""Readers for the feed's landed tables and the lookup files."""

from skytraffic.sources.tables import FlightSources

__all__ = ["FlightSources"]
