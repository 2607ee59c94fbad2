"""Competitive fare analytics for scraped bus listings, built on PySpark."""

from farefence.config import PricingConfig

__all__ = ["PricingConfig"]
