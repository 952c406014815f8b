"""Keyed tables on plain Parquet: last-write-wins upserts by partition rewrite.

Parquet has no primary keys or MERGE, so an upsert rewrites only the
partitions its rows touch:

1. winners: one row per key among the incoming rows, the greatest
   ``order_by`` winning (a ``max_by`` aggregate, combined before the
   shuffle, so a key repeated a million times never gathers in one task);
2. the stored rows of the touched partitions lose every key that arrives;
3. the union is written with ``partitionOverwriteMode=dynamic``, which
   stages the new files and swaps only those partitions at commit, leaving
   all others as they are.

The partition column must be a function of the key (a trading day, or a
hash bucket of the symbol), so one key lives in one partition. One writer at
a time; a commit is not atomic across partitions. Re-running a load with the
same input gives the same table, which is what makes retries safe.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def winners_per_key(rows: DataFrame, key: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``, then the greatest values.

    Every column other than the key rides in the struct whose owner is taken
    by ``max_by``; ties on ``order_by`` break on the values themselves, so the
    result never depends on input order.
    """
    values = [c for c in rows.columns if c not in key]
    payload = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*order_by, payload) if order_by else payload
    agg = rows.groupBy(*key).agg(F.max_by(payload, rank).alias("_row"))
    return agg.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])


def upsert(spark: SparkSession, incoming: DataFrame, path: str, key: list[str],
           partition_col: str, columns: list[str], order_by: list[Column] | None = None,
           compare_stored: bool = False, large_partitions: bool = False,
           base: DataFrame | None = None) -> DataFrame:
    """Merge ``incoming`` into the Parquet table at ``path`` and return the incoming winners.

    ``incoming`` must hold ``columns`` (the table's columns, partition column
    included) plus whatever ``order_by`` refers to. By default an incoming
    row replaces the stored row of its key whole, NULLs included. With
    ``compare_stored`` the order columns are part of ``columns`` and stored
    rows compete with incoming ones on ``order_by``, so the table converges
    to the same rows however its input is cut into loads.
    With ``large_partitions`` a partition is written by as many tasks as its
    size asks for, else by one.
    ``base`` gives the rows of a table that does not exist yet (its seed):
    the seed and the load are then merged and written in one pass.
    """
    order_cols = [c for c in incoming.columns if c not in columns]
    staged = incoming.select(*columns, *[F.col(c) for c in order_cols])
    winners = winners_per_key(staged, key, order_by or [])
    winners = winners.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _merge(spark, winners, path, key, partition_col, columns,
               order_by if compare_stored else None, large_partitions, base)
    finally:
        winners.unpersist()
    return winners


def write_tasks(df: DataFrame) -> int:
    """Tasks for a partitioned write: the session's shuffle partitions.

    An explicit count keeps adaptive execution from coalescing a small
    write into one task that would create every partition's file in turn.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _spread(df: DataFrame, partition_col: str, large_partitions: bool) -> DataFrame:
    if large_partitions:
        # Adaptive execution then splits what is larger than its advisory partition size.
        return df.hint("rebalance", partition_col)
    return df.repartition(write_tasks(df), partition_col)


def _merge(spark: SparkSession, winners: DataFrame, path: str, key: list[str],
           partition_col: str, columns: list[str], stored_order: list[Column] | None,
           large_partitions: bool, base: DataFrame | None = None) -> None:
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    exists = table_exists(spark, path)
    if not exists and base is None:
        (_spread(winners, partition_col, large_partitions).write.mode("overwrite").options(**writer_opts)
         .partitionBy(partition_col).parquet(path))
        return
    if exists:
        if winners.isEmpty():
            return
        touched = winners.select(partition_col).distinct()
        stored = spark.read.parquet(path).join(touched, partition_col, "left_semi").select(*columns)
    else:
        stored = winners_per_key(base.select(*columns), key, []).select(*columns)
    if stored_order is not None:
        merged = winners_per_key(stored.unionByName(winners), key, stored_order).select(*columns)
    else:
        kept = stored.join(winners.select(*key), key, "left_anti")
        merged = kept.unionByName(winners)
    (_spread(merged, partition_col, large_partitions).write.mode("overwrite").options(**writer_opts)
     .partitionBy(partition_col).parquet(path))
