"""Keyed stores behind any Spark data source, named by format and options.

A store with keys of its own, such as a wide-column database, takes a sent row in place of the one
it holds. Plain files have no keys: each send is then appended with a version, and a
row of a greater version counts in place of older ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import BAR_COLUMNS, BAR_SCHEMA, VALUE_COLUMNS
from quotelake.session import stored
from quotelake.sinks.keyed_table import winners_per_key

BAR_KEY = ["symbol", "trading_date"]
FILE_FORMATS = {"parquet", "orc", "json", "avro"}


@dataclass(frozen=True)
class BarStore:
    """A store of bars with one row for each symbol and trading date."""

    format: str
    options: dict[str, str] = field(default_factory=dict)

    @property
    def versioned(self) -> bool:
        return self.format.lower() in FILE_FORMATS

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        reader = spark.read.format(self.format).options(**self.options)
        if self.versioned:
            reader = reader.schema(f"{_ddl()}, version bigint")
        try:
            return reader.load()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        """The bars that the store holds; none if its files do not exist yet."""
        rows = self._rows(spark)
        if rows is None:
            return spark.createDataFrame([], BAR_SCHEMA)
        return (winners_per_key(rows, BAR_KEY, [F.col("version")]) if self.versioned else rows).select(*BAR_COLUMNS)

    def send(self, bars: DataFrame) -> None:
        """Write bars, at most one of each key, over those that the store holds."""
        bars = bars.select(*BAR_COLUMNS)
        if self.versioned:
            rows = self._rows(bars.sparkSession)
            last = rows.agg(F.max("version")).first()[0] if rows is not None else None
            bars = bars.withColumn("version", F.lit((last or 0) + 1).cast("long"))
        bars.write.format(self.format).options(**self.options).mode("append").save()


def _ddl() -> str:
    return ", ".join(f"{column.name} {column.dataType.simpleString()}" for column in BAR_SCHEMA)


def sync_bars(bars: DataFrame, store: BarStore) -> DataFrame:
    """Send the bars that the store lacks or holds with other values; returns them with an ``action``, new or changed.

    NULL equals NULL and NaN equals NaN. Keys that only the store holds stay as they are. What is sent is settled and written
    first, so a task that runs again sends the same rows.
    """
    wanted = winners_per_key(bars.select(*BAR_COLUMNS), BAR_KEY, [])
    held = store.read(bars.sparkSession).select(*BAR_KEY, F.struct(*VALUE_COLUMNS).alias("held"))
    changed = F.when(F.col("held").isNull(), "new").when(~F.col("held").eqNullSafe(F.struct(*VALUE_COLUMNS)), "changed")
    sent = stored(wanted.join(held, BAR_KEY, "left").withColumn("action", changed).where("action IS NOT NULL")
                  .select(*BAR_KEY, "action", "high", "low", "open", "close", "volume"), "bars-to-send")
    store.send(sent)
    return sent
