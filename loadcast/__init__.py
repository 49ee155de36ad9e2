"""Hourly regional energy-load prediction over Spark tables and streams."""

from loadcast.grid import Bounds, Grid

__all__ = ["Bounds", "Grid"]
