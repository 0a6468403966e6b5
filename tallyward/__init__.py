"""Cleaning, validation and reporting of monthly emergency-department returns on Apache Spark."""

from tallyward.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
