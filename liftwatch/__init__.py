"""Spark jobs for condition monitoring of oil well fleets with electric submersible pumps."""

__version__ = "0.1.0"
