"""Build dimensional warehouses from recurring snapshots with Apache Spark."""

from starforge.session import build_session
from starforge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
