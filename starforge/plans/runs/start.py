"""Bootstrap a warehouse from a previous warehouse's tables or from archived snapshots."""

from pyspark.sql import DataFrame

from starforge.operators.calendar import get_date_bounds
from starforge.plans import layout
from starforge.plans.history.merge import LISTING_KEY, merge_into, overwrite_history
from starforge.plans.star.loads import StarLoader, import_keys
from starforge.sources.tables import read_table
from starforge.sources.warehouse import Warehouse


def import_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Import the history and the three surrogate key tables, skipping any that already exist."""
    spark = warehouse.spark
    history_table = warehouse.table(layout.HISTORY)
    if not history_table.exists():
        overwrite_history(history_table, read_table(spark, data_dir, "release_history"))
    for dimension, name in layout.KEY_TABLES.items():
        import_keys(warehouse, dimension, read_table(spark, data_dir, name))


def cold_start(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Backfill the history from snapshots and load the star schema as of the latest snapshot.

    An existing history table is left unchanged, so an interrupted cold start is safe to retry.
    """
    for layer in layout.LAYERS:
        warehouse.create_layer(layer)
    if date_bounds := get_date_bounds(snapshots, "snapshot_date"):
        history_table = warehouse.table(layout.HISTORY)
        if not history_table.exists():
            merge_into(snapshots, history_table, LISTING_KEY)
        StarLoader(warehouse).load_all(history_table.read(), run_date=date_bounds[1])
