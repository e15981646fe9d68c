"""Feature tables, reports and models for an online marketplace, built on Apache Spark."""

from marketspark.session import build_session
from marketspark.sources.catalog import Marketplace
from marketspark.tariff import Tariff

__all__ = ["Marketplace", "Tariff", "build_session"]
