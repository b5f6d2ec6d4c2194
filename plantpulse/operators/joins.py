"""Join helpers for dimension tables whose size is checked, not assumed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor; above it the join shuffles.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it holds at most ``max_rows`` rows.

    The count reads only the (small) dimension; a larger table is returned
    unchanged, so the join falls back to a shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def keep_enabled(readings: DataFrame, registry: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Readings of machines registered with ``enabled`` true (exact id match; NULL is not enabled).

    A left-semi join emits each reading at most once even if the registry held
    an id twice.
    """
    enabled = registry.filter(F.col("enabled") == F.lit(True)).select("machine_id").distinct()
    return readings.join(broadcast_if_small(enabled, max_rows), "machine_id", "left_semi").select(*readings.columns)


def without_registry_entry(readings: DataFrame, registry: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Readings whose machine id matches no registry row exactly; NULL ids never match."""
    ids = registry.select("machine_id").distinct()
    return readings.join(broadcast_if_small(ids, max_rows), "machine_id", "left_anti").select(*readings.columns)
