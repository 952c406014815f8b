"""Compact the landing archive: few large files for each day, and every line once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.csv_lines import file_epoch
from quotelake.schemas import LANDING_HEADER
from quotelake.sources.line_files import read_line_files

#: Bytes of lines above which a day gets another file.
FILE_BYTES = 10_485_760
#: The date of the folders of a landed file, as ``2024/6/10``, ``year=2024/month=6/day=10`` or ``folder_date=2024-06-10``.
_FOLDERS = r"([0-9]{4})[^0-9]+([0-9]{1,2})[^0-9]+([0-9]{1,2})(?:/batch=[0-9]+)?/[^/]*$"


def folder_date(path: Column) -> Column:
    """The date of a landed file's folders; NULL if they give none."""
    return F.try_to_date(F.concat_ws("-", *[F.regexp_extract(path, _FOLDERS, i) for i in (1, 2, 3)]), "y-M-d")


def last_places(lines: DataFrame) -> DataFrame:
    """Every distinct data line with the place where it landed last, by the epoch in the file's name, then its path."""
    data = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    place = F.struct(file_epoch(F.col("path")).alias("epoch"), "path", "line_no")
    return data.groupBy("line").agg(F.max(place).alias("place")).select("line", "place.*", folder_date(F.col("place.path")).alias("folder_date"))


def compacted_files(lines: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """The new archive as rows of ``folder_date``, ``file`` (from 0 for each date) and ``value``, the whole text.

    Lines keep the order of the files that they come from, so a load still finds the same winner for each key. Sizes are summed
    within each old file, which the landing writer keeps small, and then over the files of a date.
    """
    size = F.octet_length("line") + 1
    inside = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    kept = last_places(lines).withColumn("size", size).withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    earlier = Window.partitionBy("folder_date").orderBy("epoch", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = kept.groupBy("folder_date", "epoch", "path").agg(F.sum("size").alias("size"))
    starts = files.select("path", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    placed = kept.join(starts, "path").withColumn("file", F.floor((F.col("start") + F.col("inside")) / file_bytes))
    texts = placed.groupBy("folder_date", "file").agg(F.array_sort(F.collect_list(F.struct("epoch", "path", "line_no", "line"))).alias("lines"))
    return texts.select("folder_date", "file", F.concat_ws("\n", F.lit(LANDING_HEADER), "lines.line").alias("value"))


def write_compacted(lines: DataFrame, archive: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the landed ``lines`` (path, line_no, line) as a new archive in the new folder ``archive``.

    The old files stay; delete them once this is done. Names of files sort like their dates.
    """
    files = compacted_files(lines, file_bytes)
    ordered = files.repartitionByRange("folder_date", "file").sortWithinPartitions("folder_date", "file").drop("file")
    ordered.write.partitionBy("folder_date").option("maxRecordsPerFile", 1).text(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every data line of an archive, with its text unchanged and the date of its folder."""
    lines = read_line_files(spark, archive, keep_returns=True).where("line_no != 1")
    return lines.select(folder_date(F.col("path")).alias("folder_date"), "line")
