"""Helpers shared by the operators: bounded broadcasts and dense ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dictionary (rows) that is shipped to every task as a broadcast side.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The row count is checked, so a lookup table that grows past the limit falls
    back to a shuffled join (with adaptive skew-join splitting) instead of
    exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small parameter table, refusing one larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def dense_rank_within(df: DataFrame, group: str, order: str, start: int) -> DataFrame:
    """Number the distinct ``order`` values of each ``group`` from ``start`` in byte order.

    ``df`` must hold distinct (group, order) pairs. Instead of one global sort
    per group in a single task, the pairs are range-partitioned, numbered
    within each partition, and shifted by the running total of the earlier
    partitions of the same group (a table of partitions x groups rows). The
    locally numbered frame is checkpointed so both uses see one partitioning.
    """
    ranged = (df.repartitionByRange(group, order)
              .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(order)))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", group, "_offset")), ["_pid", group])
            .select(group, order,
                    (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("int").alias("code")))
