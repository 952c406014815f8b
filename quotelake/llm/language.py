"""Language of every word of a text, and of the text as a whole.

The script of a word narrows the languages it can be in. Character trigrams
score each word in each of them, and a Viterbi pass with a penalty for every
change of language joins the words to spans.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.batches import chunks, map_texts

#: First and last code points of the scripts that tell languages apart; letters elsewhere belong to script 0.
SCRIPTS = (
    ("Latin", 0x41, 0x24F), ("Greek", 0x370, 0x3FF), ("Cyrillic", 0x400, 0x52F), ("Armenian", 0x530, 0x58F),
    ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x6FF), ("Devanagari", 0x900, 0x97F), ("Bengali", 0x980, 0x9FF),
    ("Tamil", 0xB80, 0xBFF), ("Thai", 0xE00, 0xE7F), ("Georgian", 0x10A0, 0x10FF), ("Latin", 0x1E00, 0x1EFF),
    ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
)
UNKNOWN = "und"
#: Log-likelihood that a change of language costs.
SWITCH_COST = 12.0
#: Documents of each language that the model learns from, at most; which ones depends on their ids alone.
TRAINING_DOCS = 2_000
_BUCKETS = 1 << 16
_SCRIPT_NAMES = ("other", *dict.fromkeys(name for name, _, _ in SCRIPTS))


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter (0: not a letter) and its script."""
    lower = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        if (char := chr(code)).isalpha():
            small = char.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    script = np.zeros(sys.maxunicode + 1, np.uint8)
    for name, first, last in SCRIPTS:
        script[first:last + 1] = _SCRIPT_NAMES.index(name)
    return lower, script


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-likelihood by trigram bucket and language
    in_script: np.ndarray  # by script and language


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of texts joined by blanks: their places, their trigram buckets and their scripts."""
    lower, script = _letters()
    codes = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "replace"), np.uint32)
    small = lower[codes]
    places = np.flatnonzero(small)
    mixed = small * np.uint32(0x9E3779B1)
    mixed[1:-1] = (small[:-2] * np.uint32(0x85EBCA6B)) ^ (mixed[1:-1] >> 3) ^ (small[2:] * np.uint32(0xC2B2AE35))
    mixed = mixed[places]
    return places, (mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> 16, script[codes[places]]


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                    most: int = TRAINING_DOCS) -> LanguageModel:
    """Count trigrams and scripts in at most ``most`` documents of each language."""
    rank = F.row_number().over(Window.partitionBy(lang_column).orderBy(F.xxhash64(id_column), id_column))
    chosen = (docs.where(docs[lang_column].isNotNull() & docs[text_column].isNotNull() & docs[id_column].isNotNull())
              .select(id_column, lang_column).withColumn("_rank", rank).where(F.col("_rank") <= most).select(id_column).distinct())
    rows = docs.join(F.broadcast(chosen), id_column).where(F.col(lang_column).isNotNull()).repartition(8)

    def count(texts: list[str], langs: list[str]) -> list[list]:
        found: dict[str, np.ndarray] = {}
        for text, lang in zip(texts, langs):
            _, grams, scripts = _trigrams([text])
            sums = found.setdefault(lang, np.zeros(_BUCKETS + len(_SCRIPT_NAMES), np.int64))
            sums[:_BUCKETS] += np.bincount(grams, minlength=_BUCKETS)
            sums[_BUCKETS:] += np.bincount(scripts, minlength=len(_SCRIPT_NAMES))
        sums = [{"lang": lang, "sums": x.tobytes()} for lang, x in found.items()]
        return [[sums] + [[]] * (len(texts) - 1)]

    counted = map_texts(rows, [], text_column, "counts array<struct<lang:string,sums:binary>>", count, (lang_column,))
    total: dict[str, np.ndarray] = {}
    for row in counted.where("size(counts) > 0").toLocalIterator():
        for part in row.counts:
            total[part.lang] = total.get(part.lang, 0) + np.frombuffer(part.sums, np.int64)
    languages = sorted(lang for lang, sums in total.items() if sums[:_BUCKETS].any())
    if not languages:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32), np.zeros((len(_SCRIPT_NAMES), 0), bool))
    sums = np.stack([total[lang] for lang in languages], 1).astype(float)
    grams, scripts = sums[:_BUCKETS] + 0.5, sums[_BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), scripts >= 0.01 * scripts.sum(0))


def best_path(scores: np.ndarray, cost: float = SWITCH_COST) -> np.ndarray:
    """The language number of each word on the best path through ``scores`` (words x languages)."""
    best = int(scores.sum(0).argmax())
    sums = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], 0, dtype=float)])
    if (sums - np.minimum.accumulate(sums, 0)).max() <= cost / 2:
        return np.full(len(scores), best)  # no stretch of words gains enough elsewhere to pay for a change
    last, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(last)
        other, floor = last.index(top), top - cost
        back.append([i if x >= floor else other for i, x in enumerate(last)])
        last = [(x if x >= floor else floor) + s for x, s in zip(last, row)]
    path = [last.index(max(last))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label_texts(model: LanguageModel, texts: list[str]) -> list[list]:
    """Per text: its language, the confidence in it, and its spans as (start, end, language) in code points."""
    out: list[list] = [[UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]]
    if not model.languages:
        return out
    for first, last in chunks(texts):
        places, grams, scripts = _trigrams(texts[first:last])
        if not len(places):
            continue
        begins = np.flatnonzero(np.diff(places, prepend=-1) > 1)
        scores = np.add.reduceat(model.scores[grams], begins, 0)
        possible = model.in_script[scripts[begins]]
        scores[~possible & possible.any(1, keepdims=True)] -= 50
        letters = np.diff(np.append(begins, len(places)))
        starts = places[begins]
        bounds = np.cumsum([1, *(len(t) + 1 for t in texts[first:last])])
        edges = np.searchsorted(starts, bounds)
        for i, a, b, offset in zip(range(first, last), edges[:-1].tolist(), edges[1:].tolist(), bounds.tolist()):
            if a == b:
                continue
            path = best_path(scores[a:b])
            share = np.bincount(path, letters[a:b], len(model.languages))
            best = int(share.argmax())
            total = scores[a:b][path == best].sum(0)
            sure = 1 / np.exp(np.minimum(total - total[best], 50)).sum()
            out[0][i], out[1][i] = model.languages[best], float(min(1.0, sure * share[best] / share.sum()))
            turns = np.flatnonzero(np.diff(path, prepend=-1))
            ends = np.append(turns[1:], b - a) - 1 + a
            out[2][i] = [{"start": int(starts[a + t]) - offset, "end": int(starts[e] + letters[e]) - offset,
                          "lang": model.languages[path[t]]} for t, e in zip(turns.tolist(), ends.tolist())]
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns, ``lang_pred``, ``score`` (0 to 1) and ``lang_spans``.

    The language of a text is the one with the most letters in its spans. A
    text that is missing or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, text_column,
                     "lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>",
                     lambda texts: label_texts(shared.value, texts))
