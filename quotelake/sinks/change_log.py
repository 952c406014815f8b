"""Keyed tables that a stream keeps as a log of changes, so that a batch costs what it brings.

Each micro-batch writes its changed rows to a folder of its own and leaves all
others as they are; readers merge the rows of a key. A batch that is repeated
after a stop replaces its own folder. Now and then a batch first merges the log so far into one
snapshot, from which the log goes on, so readers never merge more than
the snapshot and the batches since. Older folders are no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Batches between two snapshots.
SNAPSHOT_EVERY = 100
_SNAPSHOT = -1
_PLACE = StructType().add("log_epoch", "long").add("log_batch", "long")


def _write(rows: DataFrame, path: str, epoch: int, batch_id: int) -> None:
    (rows.withColumn("log_epoch", F.lit(epoch).cast("long")).withColumn("log_batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_epoch", "log_batch").parquet(path))


def write_changes(rows: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame],
                  every: int = SNAPSHOT_EVERY) -> None:
    """Add one batch's changed rows to the log at ``path``.

    ``merge`` brings rows of one key together, from any number of batches, and keeps their columns.
    """
    epoch = batch_id // every * every
    if batch_id and batch_id == epoch:
        before = _rows_of(rows.sparkSession, path, rows.schema, F.col("log_epoch") == epoch - every)
        _write(merge(before), path, epoch, _SNAPSHOT)
    _write(rows, path, epoch, batch_id)


def _rows_of(spark: SparkSession, path: str, schema: StructType, epoch) -> DataFrame:
    full = StructType([*(f for f in schema.fields if f.name not in _PLACE.names), *_PLACE.fields])
    return spark.read.schema(full).parquet(path).where(epoch).select(*schema.names)


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot and all later changes, not merged; ``schema`` is that of the rows written, in DDL form."""
    columns = StructType.fromDDL(schema)
    # Only the folders of snapshots are opened for this.
    newest = _rows_of(spark, path, StructType([*columns.fields, *_PLACE.fields]), F.col("log_batch") == _SNAPSHOT).agg(F.max("log_epoch")).first()[0]
    return _rows_of(spark, path, columns, F.col("log_epoch") == (newest or 0))
