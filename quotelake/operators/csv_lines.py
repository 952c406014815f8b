"""Parsing CSV files held as lines: ``(path, line_no, line)``, line 1 the header.

Columns bind by header name, per file: the header of every file is read once
and joined to its data lines by path (one small row per file), so files with
different column orders load together. Landing files name their columns
with leading spaces (``Symbol, Open, ...``), matched after trimming;
backfill files use exact names in any order, may hold extra columns, and may
quote fields that contain commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import iso_instant, iso_instant_or_date, parse_decimal
from quotelake.schemas import BACKFILL_NAMES, LANDING_NAMES

# Split on commas that are outside double quotes.
_QUOTE_AWARE_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


#: Tasks that the lines of one file are dealt over when they meet its header.
FILE_SHARES = 64


def unquote(field: Column) -> Column:
    """Strip one pair of surrounding double quotes and undo doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_plain(line: Column) -> Column:
    return F.split(line, ",", -1)


def split_quoted(line: Column) -> Column:
    return F.transform(F.split(line, _QUOTE_AWARE_COMMA, -1), unquote)


def file_epoch(path: Column) -> Column:
    """The first number in a file's name (``<epoch>-<writer>.csv``), as a long."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    digits = F.regexp_extract(name, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def bind_by_header(lines: DataFrame, names: dict[str, str], splitter, trim_names: bool) -> DataFrame:
    """Data lines with one text column per wanted name, bound through each file's header."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "path", splitter(F.col("line")).alias("header"))
    if trim_names:
        headers = headers.withColumn("header", F.transform("header", lambda h: F.trim(h)))
    data = lines.filter(F.col("line_no") != 1).withColumn("fields", splitter(F.col("line")))
    # One file may hold most lines: deal its lines over several tasks, each with a copy of the header.
    headers = headers.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(FILE_SHARES - 1))))
    data = data.withColumn("share", F.pmod("line_no", F.lit(FILE_SHARES)))
    joined = data.join(headers, ["path", "share"], "left")
    cols = []
    for header_name, column in names.items():
        pos = F.array_position(F.col("header"), F.lit(header_name))
        cols.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))).alias(f"{column}_text"))
    return joined.select("path", "line_no", "line", *cols)


def _typed(bound: DataFrame, instant) -> DataFrame:
    return bound.select(
        "path", "line_no", "line",
        F.col("symbol_text").alias("symbol"),
        instant(F.col("trading_date_text")).alias("trading_date"),
        *[parse_decimal(F.col(f"{c}_text")).alias(c) for c in ("high", "low", "open", "close", "volume")])


def with_reject_reason(bars: DataFrame) -> DataFrame:
    reason = (F.when(F.col("symbol").isNull() | (F.col("symbol") == ""), "empty_symbol")
              .when(F.col("trading_date").isNull(), "bad_trading_date"))
    return bars.withColumn("reject_reason", reason)


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Landed bar lines as typed bars with ``reject_reason`` and load order columns.

    Order: the file with the larger epoch number in its name, then the greater
    path, then the greater line number wins a key.
    """
    bound = bind_by_header(lines, LANDING_NAMES, split_plain, trim_names=True)
    out = with_reject_reason(_typed(bound, iso_instant))
    return out.withColumn("file_epoch", file_epoch(F.col("path")))


LANDING_ORDER = ["file_epoch", "path", "line_no"]


def parse_backfill_lines(lines: DataFrame) -> DataFrame:
    """Backfill lines as typed bars with ``reject_reason``; a bare date is midnight UTC."""
    bound = bind_by_header(lines, BACKFILL_NAMES, split_quoted, trim_names=False)
    return with_reject_reason(_typed(bound, iso_instant_or_date))


# Within a backfill, the greater line number wins, then the greater path.
BACKFILL_ORDER = ["line_no", "path"]


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "path", "line_no", "line", F.col("reject_reason").alias("reason"))


VALUES = ["open", "high", "low", "close", "volume"]


def backfill_conflicts(lines: DataFrame) -> DataFrame:
    """Keys given more than once with different values, and the line a load keeps."""
    rows = accepted(parse_backfill_lines(lines))
    values = F.struct(*[F.col(c) for c in VALUES])
    out = rows.groupBy("symbol", "trading_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(values).alias("variants"),
        F.max_by(values, F.struct(*[F.col(c) for c in BACKFILL_ORDER])).alias("kept"))
    return out.filter(F.col("variants") > 1).select(
        "symbol", "trading_date", "lines", "variants",
        F.col("kept.close").alias("kept_close"), F.col("kept.volume").alias("kept_volume"))


def landing_file_stats(lines: DataFrame, header: str) -> DataFrame:
    """Per landed file: folder date, data lines, bytes, header check and lines seen before.

    A line is repeated when the same text occurs at an earlier position,
    files ordered by the epoch in their name, then path, lines by number.
    The first position of each text is found with a ``min`` aggregate per
    text (combined before the shuffle), then joined back on the text.
    """
    seg = F.split(F.col("path"), "/")
    n = F.size(seg)
    folder = F.try_to_date(F.concat_ws("-", F.get(seg, n - 4), F.get(seg, n - 3), F.get(seg, n - 2)),
                           "y-M-d")
    order = F.struct(file_epoch(F.col("path")).alias("e"), F.col("path"), F.col("line_no"))
    data = (lines.filter(F.col("line_no") != 1).withColumn("pos", order)
            .groupBy("path", "line").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("pos")))
    first = data.groupBy("line").agg(F.min("pos").alias("first_pos"))
    repeated = F.col("n") - (F.col("pos") == F.col("first_pos")).cast("long")
    per_file_data = data.join(first, "line").groupBy("path").agg(
        F.sum("n").alias("data_lines"), F.sum(repeated).alias("repeated"))
    per_file = lines.groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(header))).alias("header_ok"))
    out = per_file.join(per_file_data, "path", "left")
    return out.select("path", folder.alias("folder_date"),
                      F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
                      F.col("bytes").cast("long").alias("bytes"),
                      F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                      F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"))


def _differs(a: str, b: str) -> Column:
    """Values differ; NULL equals NULL and NaN equals NaN (Spark's <=> on doubles)."""
    return ~F.col(a).eqNullSafe(F.col(b))


def correction_report(stored: DataFrame, landing_lines: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Stored bars the backfill and landing loads would change, with old and new values.

    Each load's winners are computed as the load would; landing runs after
    the backfill, so it wins a key both give.
    """
    from quotelake.sinks.keyed_table import winners_per_key
    cols = ["symbol", "trading_date"] + VALUES
    back = winners_per_key(accepted(parse_backfill_lines(history_lines)).select(*cols, "line_no", "path"),
                           ["symbol", "trading_date"], [F.col(c) for c in BACKFILL_ORDER]).select(*cols) \
        .withColumn("source", F.lit("backfill")).withColumn("stage", F.lit(0))
    land = winners_per_key(accepted(parse_landing_lines(landing_lines)).select(*cols, "file_epoch", "path", "line_no"),
                           ["symbol", "trading_date"], [F.col(c) for c in LANDING_ORDER]).select(*cols) \
        .withColumn("source", F.lit("landing")).withColumn("stage", F.lit(1))
    incoming = winners_per_key(back.unionByName(land), ["symbol", "trading_date"], [F.col("stage")])
    old = stored.select("symbol", "trading_date", *[F.col(c).alias(f"old_{c}") for c in VALUES])
    old = winners_per_key(old, ["symbol", "trading_date"], [])
    joined = incoming.join(old, ["symbol", "trading_date"])
    changed = F.filter(F.array(*[F.when(_differs(c, f"old_{c}"), F.lit(c)) for c in VALUES]),
                       lambda x: x.isNotNull())
    return (joined.withColumn("changed", changed).filter(F.size("changed") > 0)
            .select("symbol", "trading_date", "source", "changed",
                    F.col("old_close"), F.col("close").alias("new_close"),
                    F.col("old_volume"), F.col("volume").alias("new_volume")))


def _normalize(df: DataFrame, names: dict[str, str], trim: bool, instant) -> DataFrame:
    """Rename header-named text columns to stored names and type them."""
    found = {}
    for c in df.columns:
        key = c.strip() if trim else c
        if key in names and names[key] not in found:
            found[names[key]] = c
    text = {n: (F.col(f"`{found[n]}`") if n in found else F.lit(None).cast("string"))
            for n in names.values()}
    return df.select(
        text["symbol"].alias("symbol"), instant(text["trading_date"]).alias("trading_date"),
        *[parse_decimal(text[c]).alias(c) for c in ("high", "low", "open", "close", "volume")])


def normalize_landing(df: DataFrame) -> DataFrame:
    """A landing CSV read with its header (names like `` Open``) as typed stored columns."""
    return _normalize(df, LANDING_NAMES, True, iso_instant)


def normalize_backfill(df: DataFrame) -> DataFrame:
    """A backfill CSV read with its header, any column order, as typed stored columns."""
    return _normalize(df, BACKFILL_NAMES, False, iso_instant_or_date)
