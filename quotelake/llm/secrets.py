"""Scan every version of every file for secrets, reading each distinct content once.

Contents are addressed by their SHA-256. A ledger table keeps, for each content
and version of a rule, what the rule has found, so a later scan reads only
contents and rules that the ledger lacks. Findings join back to all paths and
versions that hold the content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import map_texts


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; ``group`` must have ``least`` characters."""

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0
    any_case: bool = False


#: In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 16),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}", 32),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 64),
)
_LEDGER = "blob string, kind string, rule_version int, spans array<struct<start:int,end:int>>"


def find_spans(rule: Rule, texts: list[str]) -> list[list[dict]]:
    """Leftmost non-overlapping matches in code points; those that are too short are dropped."""
    pattern = re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
    return [[{"start": m.start(), "end": m.end()} for m in pattern.finditer(text)
             if m.end(rule.group) - m.start(rule.group) >= rule.least] for text in texts]


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; a new ledger starts with none."""
    spark.createDataFrame([], _LEDGER).write.mode("ignore").parquet(path)
    return spark.read.schema(_LEDGER).parquet(path)


def addressed(versions: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns of every version with ``blob``, the address of its content."""
    return versions.select(*keep, F.sha2(F.coalesce(versions[text_column], F.lit("")), 256).alias("blob"))


def update_ledger(versions: DataFrame, ledger_path: str, text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents and rule versions that the ledger at ``ledger_path`` lacks, and append them.

    Each pair gets a row, with or without findings, so it counts as scanned.
    A scan that fails appends nothing and can be run again.
    """
    spark = versions.sparkSession
    known = _read_ledger(spark, ledger_path)
    complete = F.lit(True)
    for rule in rules:
        complete &= F.max((known.kind == rule.kind) & (known.rule_version == rule.version))
    scanned = known.groupBy("blob").agg(F.collect_set(F.struct("kind", "rule_version")).alias("rules"),
                                        complete.alias("complete"))
    text = F.coalesce(versions[text_column], F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    unseen = blobs.join(scanned, "blob", "left").where("complete is null or not complete")

    def scan(texts: list[str], seen: list[list[dict] | None]) -> list[list]:
        seen = [{(x["kind"], x["rule_version"]) for x in old or ()} for old in seen]
        found: list[list[dict]] = [[] for _ in texts]
        for rule in rules:
            todo = [i for i, old in enumerate(seen) if (rule.kind, rule.version) not in old]
            for i, spans in zip(todo, find_spans(rule, [texts[i] for i in todo])):
                found[i].append({"kind": rule.kind, "rule_version": rule.version, "spans": spans})
        return [found]

    found = map_texts(unseen, ["blob"], "text", "found array<struct<kind:string,rule_version:int,"
                      "spans:array<struct<start:int,end:int>>>>", scan, ("rules",))
    found.select("blob", F.inline("found")).write.mode("append").parquet(ledger_path)


def secret_findings(versions: DataFrame, ledger_path: str, keep: list[str], text_column: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every version: the ``keep`` columns and ``findings``.

    ``findings`` is an array of (start, rule_no, end, kind), sorted by place and
    then by the rules' order. Places are code points, the end exclusive. The
    ledger is brought up to date first. A missing text counts as an empty one
    and has no findings; equal texts share one scan and all get its findings.
    """
    update_ledger(versions, ledger_path, text_column, rules)
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (f"{rule.kind} {rule.version}", i)])
    placed = F.transform("spans", lambda s: F.struct(
        s.start.alias("start"), F.col("rule_no"), s.end.alias("end"), F.col("kind")))
    found = (_read_ledger(versions.sparkSession, ledger_path)
             .withColumn("rule_no", order[F.concat_ws(" ", "kind", "rule_version")])
             .where("rule_no is not null and size(spans) > 0")
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(placed))).alias("findings")))
    nothing = F.array().cast(found.schema["findings"].dataType)
    return (addressed(versions, keep, text_column).join(found, "blob", "left")
            .select(*keep, F.coalesce("findings", nothing).alias("findings")))
