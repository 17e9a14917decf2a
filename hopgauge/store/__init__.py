"""The Parquet table store maintained by the jobs."""

from hopgauge.store.loads import Load, Snapshot, Store, Written
from hopgauge.store.tables import Table

__all__ = ["Load", "Snapshot", "Store", "Table", "Written"]
