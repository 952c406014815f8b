"""Remove lines that occur elsewhere in the corpus, exactly or with small changes.

Lines get MinHash signatures of their eight-character shingles. Lines that
share one of twelve bands of four minima are candidates. Longer signatures tell
chance matches apart, and the whole shingle sets of the others are compared.
Distributed union-find joins similar lines, and of each group only the first
line of the corpus stays.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import chunks, map_texts, stored
from quotelake.llm.components import connected_components
from quotelake.llm.near_duplicates import most_errors, signatures
from quotelake.llm.similar_sets import closer_families, confirmed_links, family_blocks, key_groups, mixed

SHINGLE, BANDS, BAND_MINIMA = 8, 12, 4
SIMILAR_PER_CENT = 80
_MINIMA = BANDS * BAND_MINIMA
_NONE = np.uint32(0xFFFFFFFF)


def line_id(line: str) -> int:
    """A signed 64-bit number for the exact text of a line."""
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the lines, and the line number of each; a shorter line is one shingle."""
    padded = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xD6E8FEB86659FD93), (4, 0xC2B2AE3D27D4EB4F)):
        codes = codes[:-step] * np.uint64(factor) + (codes[step:] ^ (codes[step:] >> np.uint64(31)))
    lengths = np.array([len(line) for line in padded])
    number = np.repeat(np.arange(len(lines)), lengths)[:len(codes)]
    left = np.repeat(np.cumsum(lengths), lengths)[:len(codes)] - np.arange(len(codes))
    inside = left >= SHINGLE
    return mixed(codes[inside]), number[inside]


def line_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each line."""
    out = []
    for first, last in chunks(lines):
        hashes, number = _shingles(lines[first:last])
        out += [np.unique(part) for part in np.split(hashes, np.searchsorted(number, np.arange(1, last - first)))]
    return out


def line_keys(lines: list[str]) -> np.ndarray:
    """``BANDS`` 64-bit keys for each line, from one hash of each shingle.

    The hash deals the shingles to as many bins as there are minima; an empty
    bin takes the minimum of the next bin that has one.
    """
    out = np.empty((len(lines), BANDS), np.uint64)
    for first, last in chunks(lines):
        hashes, number = _shingles(lines[first:last])
        bins = ((hashes >> np.uint64(32)) * np.uint64(_MINIMA) >> np.uint64(32)).astype(np.int64)
        least = np.full((last - first) * _MINIMA, _NONE)
        np.minimum.at(least, number * _MINIMA + bins, hashes.astype(np.uint32))
        least = np.tile(least.reshape(-1, _MINIMA), 2)
        place = np.where(least != _NONE, np.arange(2 * _MINIMA), 2 * _MINIMA - 1)
        place = np.minimum.accumulate(place[:, ::-1], 1)[:, ::-1][:, :_MINIMA]
        minima = np.take_along_axis(least, place, 1).astype(np.uint64).reshape(-1, BANDS, BAND_MINIMA)
        keys = np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_MINIMA):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, i])
        out[first:last] = keys
    return out


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   per_cent: int = SIMILAR_PER_CENT) -> DataFrame:
    """For every document the id column, ``n_lines`` and ``repeated``, the places of its lines to remove.

    Places count from 0 in the text split at line feeds. The first line of a
    group of equal or similar lines, by document id and place, stays. Lines
    shorter than a shingle are compared as a whole, and blank lines always
    stay. A missing or empty text is one empty line. Ids should be unique; rows that share one are treated
    alike, and rows without an id keep all their lines.
    """

    def read(texts: list[str]) -> list[list]:
        ids, keys, sizes, seen = [], [], [], set()
        for text in texts:
            lines = text.split("\n")
            here = [line_id(line) if line.strip() else None for line in lines]
            new = {i: line for i, line in zip(here, lines) if i is not None and i not in seen}
            seen.update(new)
            ids.append(here)
            keys.append([*new])
            sizes.append([*new.values()])
        flat = line_keys([line for lines in sizes for line in lines]) if seen else np.zeros((0, BANDS), np.uint64)
        ends = np.cumsum([0, *map(len, keys)])
        return [ids, keys, [flat[a:b].tobytes() for a, b in zip(ends, ends[1:])]]

    text = docs.select(docs[id_column].alias("own_id"), docs[text_column].alias("text"))
    lines = stored(map_texts(text, ["own_id"], "text", "lines array<bigint>, ids array<bigint>, keys binary", read), "line-signatures")
    placed = (lines.where("own_id is not null").select("own_id", F.posexplode("lines").alias("place", "line"))
              .where("line is not null").select("line", F.struct("own_id", "place").alias("at")))
    first = stored(placed.groupBy("line").agg(F.min("at").alias("at"), F.count("*").alias("n")), "distinct-lines")

    candidates = key_groups(lines, BANDS, first.count())
    members = first.join(candidates, first.line == candidates.node, "left_semi")
    wanted = members.groupBy("at.own_id").agg(F.collect_list(F.struct("at.place", F.col("line").alias("node"))).alias("wanted"))
    found = (text.join(wanted, "own_id").withColumn("all", F.split("text", "\n"))
             .select(F.explode(F.transform("wanted", lambda w: F.struct(
                 w.node.alias("node"), F.get("all", w.place).alias("text")))).alias("one")).select("one.*"))
    # Rows that share an id may hold another text at a place; its line is then not the one looked for.
    found = stored(found.dropDuplicates(["node"]), "candidate-lines")

    def sign(texts: list[str]) -> list[list]:
        return [[row.tobytes() for row in signatures(line_sets(texts))]]

    signed = map_texts(found, ["node"], "text", "signature binary", sign).withColumnRenamed("node", "id")
    blocks = found.join(family_blocks(closer_families(candidates, signed, most_errors(per_cent))), "node")
    groups = connected_components(confirmed_links(blocks, line_sets, per_cent))

    grouped = first.join(groups, first.line == groups.node, "left").select(
        "line", "at", "n", F.coalesce("root", "line").alias("root"))
    stays = grouped.groupBy("root").agg(F.min("at").alias("stays"), F.sum("n").alias("total")).where("total > 1")
    removed = (placed.join(grouped.select("line", "root").join(stays, "root"), "line").where("at != stays")
               .groupBy("at.own_id").agg(F.array_sort(F.collect_set("at.place")).alias("repeated")))
    return (lines.join(removed, "own_id", "left")
            .select(F.col("own_id").alias(id_column), F.size("lines").alias("n_lines"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def without_lines(docs: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without their repeated lines; a document that had nothing else goes."""
    places = repeated.where("size(repeated) > 0").select(F.col(id_column).alias("_own"), "repeated").dropDuplicates(["_own"])
    kept = F.filter(F.split(docs[text_column], "\n"), lambda _, i: ~F.array_contains("repeated", i))
    joined = docs.join(places, docs[id_column] == places._own, "left")
    text = F.when(F.col("repeated").isNull(), docs[text_column]).otherwise(F.array_join(kept, "\n"))
    return (joined.withColumn("_text", text).where(F.col("repeated").isNull() | F.col("_text").rlike(r"\S"))
            .select(*[F.col("_text").alias(c) if c == text_column else docs[c] for c in docs.columns]))
