"""Spark jobs for analysing a fishing fleet, its owners and its financing."""

from quayside.config import DEFAULTS, FocalBank, Settings

__version__ = "0.2.0"
__all__ = ["DEFAULTS", "FocalBank", "Settings"]
