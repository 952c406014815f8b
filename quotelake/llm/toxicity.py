"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel compares words by the three-letter subsequences that they share,
where up to two other characters may stand between the letters at a discount.
An insult thus stays close to its forms with inserted or missing characters.
A Nystroem map on landmark words makes the machine linear, and its landmarks
fold into one table of subsequence weights, so a whole text is scored in one
pass. The worst word of a text decides.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.batches import chunks, map_texts

#: Labelled documents that the machine learns from, at most; which ones depends on their ids alone.
TRAINING_ROWS = 20_000
#: Words of each kind that become landmarks, and inoffensive words to learn from.
LANDMARKS, CLEAN_WORDS = 200, 1_500
#: Words that are looked at as possible insults, and toxic documents that must hold one.
SUSPECTS, FEWEST, ENOUGH = 3_000, 4, 4
DECAY, LONGEST = 0.6, 4
_BUCKET_BITS = 20
_GAPS = [(a, b) for b in range(2, LONGEST + 1) for a in range(1, b)]


@cache
def _characters() -> np.ndarray:
    """Each code point in lower case; 0 for white space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isspace():
            table[code] = 0
        elif char.isupper() and len(small := char.lower()) == 1:
            table[code] = ord(small)
    return table


def _subsequences(codes: np.ndarray):
    """For each pair of gaps: the bucket of the subsequence that starts at each place, its weight or 0."""
    padded = np.concatenate([codes, np.zeros(LONGEST, np.uint32)])
    first, second, third = (padded * np.uint32(m) for m in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35))
    blanks, n = np.cumsum(padded == 0, dtype=np.int32), len(codes)
    for a, b in _GAPS:
        mixed = first[:n] ^ (second[a:a + n] + (third[b:b + n] >> 7))
        inside = blanks[b - 1:b - 1 + n] == blanks[:n]  # no blank between the outer two
        yield (mixed * np.uint32(0x2C1B3C6D)) >> (32 - _BUCKET_BITS), inside * np.float32(DECAY ** (b + 1))


def word_scores(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kernel-weighted sum of every word, by the length-normed kernel, and each text's first word number."""
    codes = _characters()[np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "replace"), np.uint32)]
    total = np.zeros(len(codes), np.float32)
    for bucket, weight in _subsequences(codes):
        total += table[bucket] * weight
    blanks = np.flatnonzero(codes == 0)
    length = np.diff(blanks)  # of a word and one blank
    norm = np.zeros(len(length))
    for _, b in _GAPS:
        norm += np.maximum(length + 1 - b, 0) * DECAY ** (2 * b + 2)
    words = length > 1
    scores = np.add.reduceat(total, blanks[:-1])[words] / np.sqrt(norm[words])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return scores, np.searchsorted(blanks[:-1][words], bounds)


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float
    #: Log-odds of a text: constant, weight of the worst word, weight of the number of words.
    odds: np.ndarray


def worst_words(texts: list[str], table: np.ndarray, bias: float) -> np.ndarray:
    """Per text: the highest word score (-2 at least), and the logarithm of its number of words."""
    out = np.tile([-2.0, 0.0], (len(texts), 1))
    for first, last in chunks(texts):
        scores, starts = word_scores(texts[first:last], table)
        counts = np.diff(starts)
        out[first:last, 1] = np.log1p(counts)
        if (some := np.flatnonzero(counts)).size:
            worst = np.maximum.reduceat(scores, starts[:-1][some]) + bias
            out[first + some, 0] = np.maximum(worst, -2)
    return out


def _table_of(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The weighted sum of the words' normed subsequence vectors."""
    table = np.zeros(1 << _BUCKET_BITS)
    for word, weight in zip(words, weights):
        codes = _characters()[np.frombuffer(f" {word} ".encode("utf-32-le", "replace"), np.uint32)]
        norm = sum(max(len(word) + 2 - b, 0) * DECAY ** (2 * b + 2) for _, b in _GAPS)
        for bucket, each in _subsequences(codes):
            # The last blank begins no subsequence of this word.
            np.add.at(table, bucket[:-1], each[:-1] * weight / np.sqrt(norm))
    return table.astype(np.float32)


def fit_word_machine(toxic: list[str], clean: list[str], ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine on Nystroem features; returns its table and bias."""
    landmarks = toxic[:LANDMARKS] + clean[:LANDMARKS]
    words = toxic + clean
    kernel = np.stack([word_scores(words, _table_of([z], np.ones(1)))[0] for z in landmarks], 1).astype(float)
    among = kernel[[*range(min(len(toxic), LANDMARKS)), *range(len(toxic), len(toxic) + min(len(clean), LANDMARKS))]]
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    keep = values > 1e-3 * values.max()
    nystroem = vectors[:, keep] / np.sqrt(values[keep])
    rows = np.hstack([kernel @ nystroem, np.ones((len(words), 1))])
    sign = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.repeat([len(words) / 2 / len(toxic), len(words) / 2 / len(clean)], [len(toxic), len(clean)])
    weight, inside = np.zeros(rows.shape[1]), np.ones(len(words), bool)
    for _ in range(50):
        some = rows[inside] * cost[inside, None]
        weight = np.linalg.solve(some.T @ rows[inside] + ridge * np.eye(len(weight)), some.T @ sign[inside])
        before, inside = inside, sign * (rows @ weight) < 1
        if (before == inside).all():
            break
    return _table_of(landmarks, nystroem @ weight[:-1]), float(weight[-1])


def explaining_words(documents: dict[str, set]) -> list[str]:
    """Few words that explain the toxic documents, from the documents of each suspect.

    Copies of one toxic document make all its words suspects. So the word that
    explains most documents comes first, and a document with ``ENOUGH`` chosen
    words no longer speaks for its others.
    """
    chosen, explained = [], {}
    while documents and len(chosen) < LANDMARKS:
        word = max(sorted(documents), key=lambda w: len(documents[w]))
        if len(documents[word]) < FEWEST:
            break
        chosen.append(word)
        done = set()
        for doc in documents.pop(word):
            explained[doc] = explained.get(doc, 0) + 1
            if explained[doc] == ENOUGH:
                done.add(doc)
        for docs in documents.values():
            docs -= done
    return chosen


def _fit_odds(worst: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the columns of :func:`worst_words`."""
    rows = np.hstack([np.ones((len(worst), 1)), worst])
    odds = np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ odds, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.05 * np.eye(3)
        odds += np.linalg.solve(curve, rows.T @ (labels - chance) - 0.05 * odds)
    return odds


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the machine on at most ``most`` labelled documents, chosen by a hash of their ids.

    Words that explain why documents are toxic stand for insults, words of
    other documents for inoffensive ones. Without examples of both kinds, every text
    gets the share of toxic labels as its score.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.max(label_column).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(most))
    rows = (docs.select(id_column, text_column).join(F.broadcast(chosen), id_column).groupBy(F.col(text_column).alias("_body"))
            .agg(F.max("_label").alias("_label"), F.min(id_column).alias("_id")).cache())
    total, toxic_docs = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    share = (toxic_docs + 0.5) / (total + 1)
    said = (rows.select("_id", "_label", F.explode(F.array_distinct(F.split(F.lower("_body"), r"\s+"))).alias("word"))
            .where("word != ''").groupBy("word").agg(
                F.sum("_label").alias("toxic"), F.count("*").alias("docs"),
                F.collect_list(F.when(F.col("_label") == 1, F.col("_id"))).alias("ids")))
    suspects = (said.where((F.col("toxic") >= FEWEST) & (F.col("toxic") > 0.8 * F.col("docs")))
                .orderBy(F.desc("toxic"), "word").limit(SUSPECTS))
    toxic = explaining_words({r.word: set(r.ids) for r in suspects.select("word", "ids").toLocalIterator()})
    harmless = said.where(F.col("toxic") <= F.col("docs") * share)
    clean = [r.word for order in ([F.desc("docs")], [F.xxhash64("word")])
             for r in harmless.select("word", "docs").orderBy(*order, "word").limit(CLEAN_WORDS // 2).collect()]
    if toxic and clean:
        clean = [*dict.fromkeys(clean)]
        table, bias = fit_word_machine(toxic, clean)
        # Learn again from the harmless words that look most like insults.
        likely = map_texts(harmless, ["word"], "word", "score double",
                           lambda words: [worst_words(words, table, bias)[:, 0].tolist()])
        hard = likely.where("score > -0.9").orderBy(F.desc("score"), "word").limit(CLEAN_WORDS // 3).collect()
        table, bias = fit_word_machine(toxic, [*dict.fromkeys([r.word for r in hard] + clean)])
        measured = map_texts(rows, ["_label"], "_body", "worst array<double>",
                             lambda texts: [worst_words(texts, table, bias).tolist()]).collect()
        odds = _fit_odds(np.array([r.worst for r in measured]), np.array([r._label for r in measured]))
    else:
        table, bias, odds = np.zeros(1 << _BUCKET_BITS, np.float32), 0.0, np.array([np.log(share / (1 - share)), 0, 0])
    rows.unpersist()
    return ToxicityModel(table, bias, odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score``, the chance that a text is toxic (a missing text counts as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> list[list]:
        m = shared.value
        logit = m.odds[0] + worst_words(texts, m.table, m.bias) @ m.odds[1:]
        return [(1 / (1 + np.exp(-np.clip(logit, -30, 30)))).tolist()]

    return map_texts(docs, keep, text_column, "score double", score)
