"""Clickstream analytics for web shops on Apache Spark."""

from shoptrail.settings import EXAMPLE_SHOP, DateRange, Settings

__all__ = ["EXAMPLE_SHOP", "DateRange", "Settings"]
