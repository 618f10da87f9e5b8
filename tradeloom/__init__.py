"""Prepare, extend, audit and risk-score a bank's trade data on Spark."""

from tradeloom.session import build_session
from tradeloom.settings import Settings
from tradeloom.sources.book import Book
from tradeloom.sources.warehouse import Warehouse

__all__ = ["Book", "Settings", "Warehouse", "build_session"]
