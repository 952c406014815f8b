"""Draw documents that look like a target collection, by importance resampling over hashed n-grams.

The feature of an n-gram is the CRC-32 of its bytes, in a fixed number of
buckets. Each document is scanned once: its words are joined by one space, and the
running CRC after every word is stored. The CRC of any run of words then comes from
two of these prefixes. A prefix's CRC shifted over the bytes that follow it is
its whole part in the later one, so an exclusive-or over GF(2) takes it out again.

A bucket's gain compares its smoothed share of the target's features with its share of
all documents' features. Gumbel noise, fixed by a seed and the document's id, turns
the highest scores into a sample drawn by weight without replacement.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import map_texts, stored

#: Lower case for A-Z, a space for every ASCII character that is no letter or digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _one_byte() -> np.ndarray:
    """The CRC register after one zero byte, for each value of its low byte."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = (value >> np.uint32(1)) ^ np.where(value & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return value


ONE_BYTE = _one_byte()


def _shifted(register: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit registers, given by its values for each of the four bytes."""
    parts = [tables[i][(register >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@lru_cache(64)
def doubled_shift(power: int) -> np.ndarray:
    """Tables of the shift over ``2**power`` zero bytes."""
    if power:
        half = doubled_shift(power - 1)
        return np.stack([_shifted(table, half) for table in half])
    register = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]).astype(np.uint32)
    return (register >> np.uint32(8)) ^ ONE_BYTE[register & np.uint32(255)]


def shift(register: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC register after as many zero bytes as ``lengths`` says."""
    register = register.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        wanted = np.flatnonzero(lengths >> power & 1)
        register[wanted] = _shifted(register[wanted], doubled_shift(power))
    return register


def ngram_crcs(text: str, longest: int) -> tuple[int, np.ndarray]:
    """Number of words of ``text``, and the CRC-32 of every run of 1 to ``longest`` words, joined by one space."""
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
    if not words:
        return 0, np.zeros(0, np.uint32)
    spaced = [words[0], *(b" " + word for word in words[1:])]
    ends = np.cumsum([*map(len, spaced)])
    # Registers without the CRC's first and last inversion, in which shifts are linear.
    after = np.fromiter(accumulate(spaced, lambda crc, part: crc32(part, crc), initial=0), np.uint32, len(words) + 1)
    after = after[1:] ^ np.uint32(0xFFFFFFFF)
    before = np.concatenate([[np.uint32(0xFFFFFFFF)], (after[:-1] >> np.uint32(8)) ^ ONE_BYTE[(after[:-1] ^ np.uint32(32)) & np.uint32(255)]])
    starts = np.concatenate([[0], ends[:-1] + 1])
    found = []
    for n in range(1, min(longest, len(words)) + 1):
        first, last = slice(0, len(words) - n + 1), slice(n - 1, None)
        # The prefix before the run is replaced by the register that a CRC begins with.
        found.append(after[last] ^ shift(before[first] ^ np.uint32(0xFFFFFFFF), ends[last] - starts[first]))
    return len(words), np.concatenate(found) ^ np.uint32(0xFFFFFFFF)


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_column: str = "text") -> DataFrame:
    """(bucket, n): features of all texts in each bucket that has any."""
    def count(texts: list[str]) -> list[list]:
        total = np.zeros(buckets, np.int64)
        for text in texts:
            total += np.bincount(ngram_crcs(text, longest)[1] % buckets, minlength=buckets)
        return [[np.flatnonzero(total)] + [[]] * (len(texts) - 1), [total[total > 0]] + [[]] * (len(texts) - 1)]

    found = map_texts(docs, [], text_column, "bucket array<bigint>, n array<bigint>", count)
    return found.select(F.inline(F.arrays_zip("bucket", "n"))).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many thousandths of a nat each bucket speaks for the target; one number for each of ``buckets``."""
    counts = []
    for table in (docs, target):
        n = np.zeros(buckets)
        # At most one row for each bucket reaches the driver.
        for row in bucket_counts(table, longest, buckets).toLocalIterator():
            n[row.bucket] = row.n
        counts.append(n)
    s, t = counts
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def likeness(docs: DataFrame, target: DataFrame, keep: list[str], longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """The ``keep`` columns, ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's features, rounded down.

    ``docs`` and ``target`` have a column ``text``; a missing text is empty. A text without words has the weight 0.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, longest, buckets))

    def weigh(texts: list[str]) -> list[list]:
        out: list[list] = [[], [], []]
        for text in texts:
            words, crcs = ngram_crcs(text, longest)
            total = int(gains.value[crcs % buckets].sum())
            for column, value in zip(out, (words, len(crcs), total // max(1, len(crcs)))):
                column.append(value)
        return out

    return map_texts(docs, keep, "text", "n_words bigint, n_features bigint, weight bigint", weigh)


def gumbel_score(weight: Column, name: Column, seed: int) -> Column:
    """``weight`` with Gumbel noise in thousandths, the same each time for one name and seed."""
    drawn = F.conv(F.left(F.sha2(F.concat_ws(":", F.lit(str(seed)), name.cast("string")), 256), F.lit(8)), 16, 10).cast("double")
    return weight + F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def draw(weighted: DataFrame, per_cent: int, least_words: int, seed: int, id_column: str = "doc_id") -> DataFrame:
    """``weighted`` with ``score`` and ``rank``, which counts from 1 and is NULL for documents that are not drawn.

    Of the documents with ``least_words`` words or more, the given share with the highest scores is drawn; the smaller
    id wins a tie. Ranks come from one sort of all documents in ranges, each of which is numbered on its own.
    """
    # Written first, as sampling the ranges reads the table once more.
    scored = stored(weighted, "weighted-documents").withColumn("score", gumbel_score(F.col("weight"), F.col(id_column), seed))
    order = [F.col("n_words") < least_words, F.desc("score"), F.col(id_column)]
    ranged = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this number are the range, the lower 33 count its rows.
    numbered = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "ranked-documents")
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    numbered = numbered.withColumn("_range", F.shiftright("_place", 33))
    sizes = numbered.groupBy("_range").agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= least_words).alias("fit"))
    # One row for each range, so this window is as small as the number of tasks.
    before = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"),
                          F.sum("fit").over(Window.partitionBy(F.lit(0))).alias("_fit"))
    rank = F.col("_start") + place + 1
    drawn = (rank <= F.floor(F.col("_fit") * per_cent / 100)) & (F.col("n_words") >= least_words)
    return numbered.join(starts, "_range").select(*scored.columns, F.when(drawn, rank).alias("rank"))
