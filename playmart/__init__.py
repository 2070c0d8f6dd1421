"""A star-schema warehouse for music-streaming logs, built on PySpark."""

from playmart.plans.load import Load, LoadOptions
from playmart.warehouse import Warehouse

__all__ = ["Load", "LoadOptions", "Warehouse"]
