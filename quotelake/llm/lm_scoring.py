"""Cross-entropy difference: how much more a text reads like a target corpus than like the corpus at large.

Two bigram models, one of the target documents and one of all documents, share
one vocabulary, the subword tokens of a given tokenizer, and one smoothing. Each token's
loss under the background model less its loss under the target model, averaged
over a document, is its score. Every pair of neighbouring tokens is counted, in a table that grows with the corpus.
Pairs above a fixed share of all pairs, whose number that share bounds, are sent to every task; the others of a
document are joined with the table.
"""

from __future__ import annotations

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import free_name, map_texts, stored
from quotelake.llm.packing import token_encoding

#: Weight of the unigram model in the smoothed bigram model, as pseudo-counts.
SMOOTHING = 20.0
#: Pairs that make up at least one in so many of all pairs are sent to every task, so there are no more of them.
FREQUENT = 200_000
_BITS = 20


def token_pairs(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The pairs of neighbouring tokens of ``text`` between two edges, as numbers; an empty text has none."""
    tokens = encoding.encode_to_numpy(text, allowed_special="all").astype(np.int64)
    edge = [encoding.n_vocab] if len(tokens) else []
    tokens = np.concatenate([edge, tokens, edge]).astype(np.int64)
    return (tokens[:-1] << _BITS) | tokens[1:]


class GainTable:
    """Gains of pairs by a hash of the pair. Of pairs with one hash the last given stays, and the others are not found."""

    _BITS = 21

    def __init__(self, pairs: np.ndarray, gains: np.ndarray):
        self.pairs, self.gains = np.full(1 << self._BITS, -1), np.zeros(1 << self._BITS)
        places = self._places(pairs)
        self.pairs[places], self.gains[places] = pairs, gains

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._BITS)).astype(np.int64)

    def add_up(self, pairs: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum of the gains of the pairs found, and the other pairs."""
        places = self._places(pairs)
        there = self.pairs[places] == pairs
        return float(self.gains[places[there]].sum()), pairs[~there]


def pair_counts(docs: DataFrame, target: DataFrame, tokenizer: str, id_column: str, text_column: str) -> DataFrame:
    """(pair, n, n_target): how often each pair of tokens occurs in all documents and in those of the target."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    wanted = target.select(target[id_column].alias("_wanted")).distinct().hint("merge")
    texts = docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_said"))
    marked = texts.join(wanted, F.col("_id") == F.col("_wanted"), "left").select("_said", F.col("_wanted").isNotNull().alias("_good"))

    def count(said: list[str], good: list[bool]) -> list[list]:
        found = [token_pairs(token_encoding(shared.value), text) for text in said]
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        wanted, times = np.unique(np.concatenate([found[0][:0], *(f for f, is_good in zip(found, good) if is_good)]), return_counts=True)
        n_target = np.zeros_like(n)
        n_target[np.searchsorted(pairs, wanted)] = times
        return [[values] + [[]] * (len(said) - 1) for values in (pairs, n, n_target)]

    counted = map_texts(marked, [], "_said", "pair array<bigint>, n array<bigint>, n_target array<bigint>", count, ("_good",))
    return counted.select(F.inline(F.arrays_zip("pair", "n", "n_target"))).groupBy("pair").agg(
        F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def cross_entropy_difference(docs: DataFrame, target: DataFrame, tokenizer: str, keep: list[str], id_column: str = "doc_id",
                             text_column: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` and ``score``, in nats a token; higher is closer to the target.

    ``target`` lists the ids of the target documents; unknown and repeated ids
    do not matter. All documents count for the background. ``tokenizer`` is the text of a byte-level ``tokenizer.json``.
    The end of a text counts as a token; an empty or missing text has no tokens and the score 0.
    """
    pairs = stored(pair_counts(docs, target, tokenizer, id_column, text_column), "pair-counts")
    # One row for each token of the vocabulary.
    tokens = pairs.groupBy((F.col("pair") % (1 << _BITS)).alias("token")).agg(
        F.sum("n").alias("token_n"), F.sum("n_target").alias("token_n_target"))
    total = tokens.agg(F.coalesce(F.sum("token_n"), F.lit(0)).alias("n"), F.coalesce(F.sum("token_n_target"), F.lit(0)).alias("n_target")).first()
    size = token_encoding(tokenizer).n_vocab + 1

    def log_chance(n: str) -> Column:
        # Every token of a text is once the first and once the second of a pair, as its edges are one symbol. So the
        # sum over a text stays the same if each pair is divided by the count of its second token, not of its first.
        token = F.col(f"token_{n}")
        unigram = (token + 1) / F.lit(float(total[n] + size))
        return F.log((F.col(n) + SMOOTHING * unigram) / (token + SMOOTHING))

    gains = (pairs.withColumn("token", F.col("pair") % (1 << _BITS)).join(F.broadcast(tokens), "token")
             .select("pair", (log_chance("n_target") - log_chance("n")).alias("gain"), "n", (F.col("n") * frequent >= total.n).alias("frequent")))
    sent = gains.where("frequent").toPandas().sort_values(["n", "pair"])
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, sent.pair.to_numpy(np.int64), sent.gain.to_numpy(float)))

    tables: list[GainTable] = []  # one for each task

    def score(said: list[str]) -> list[list]:
        encoding = token_encoding(shared.value[0])
        tables.extend([] if tables else [GainTable(*shared.value[1:])])
        out: list[list] = [[], [], [], []]
        for text in said:
            found = token_pairs(encoding, text)
            known, others = tables[0].add_up(found)
            rare, counts = np.unique(others, return_counts=True)
            for column, value in zip(out, (len(found), known, rare, counts)):
                column.append(value)
        return out

    row, known, pair, n = (free_name(docs, name) for name in ("_row", "_known", "_pair", "_n"))
    texts = stored(map_texts(docs.withColumn(row, F.monotonically_increasing_id()), [*keep, row], text_column,
                             f"n_tokens bigint, {known} double, {pair} array<bigint>, {n} array<bigint>", score), "scored-texts")
    rare = texts.select(F.col(row).alias("row"), F.inline(F.arrays_zip(F.col(pair).alias("pair"), F.col(n).alias("times"))))
    sums = rare.join(gains, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("gain")).alias("rare_sum")).select(
        F.col("row").alias(f"{row}_of"), F.col("rare_sum").alias(f"{row}_sum"))
    whole = (F.col(known) + F.coalesce(F.col(f"{row}_sum"), F.lit(0.0))) / F.col("n_tokens")
    return texts.join(sums, texts[row] == sums[f"{row}_of"], "left").select(
        *[texts[name] for name in keep if name.lower() != "n_tokens"], "n_tokens",
        F.when(F.col("n_tokens") > 0, whole).otherwise(0.0).alias("score"))
